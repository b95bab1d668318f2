"""Structured Streaming jobs: live graph tables from the placement feed,
upserts from the correction feed, and incremental ingest of the export."""
