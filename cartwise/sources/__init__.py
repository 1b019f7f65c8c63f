"""Readers and writers: Parquet tables, CSV exports, artifact store, API posts."""
