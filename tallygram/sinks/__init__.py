"""Writers for text reports, Parquet tables and incrementally loaded tables."""
