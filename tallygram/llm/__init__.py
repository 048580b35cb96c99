"""Training data preparation for language models: extraction, filtering, deduplication, mixing and packing.

Operators accept any DataFrame with their required columns, usually a BIGINT ``doc_id`` and ``text``.
Extra columns never cause conflicts, regardless of name. The rest of the library does not depend on this package.
"""
