"""Readers and writers: named Parquet tables, CSV and text files, JSON envelopes, model store."""
