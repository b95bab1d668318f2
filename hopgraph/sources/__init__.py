"""Readers and writers: Parquet tables, the raw history export, and the
text formats the jobs publish."""
