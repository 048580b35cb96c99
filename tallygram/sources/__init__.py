"""Readers and parsers for text files, XML dumps and Parquet tables."""
