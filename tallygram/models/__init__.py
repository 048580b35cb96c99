"""Models trained on texts, names and posts."""
