"""Batch jobs that persist output: publishing reports, loading tables and keeping them up to date."""
