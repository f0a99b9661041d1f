"""Readers and parsers of the inputs: Parquet and text scans, raw bid-log
lines, the app dictionary, the IP range library, access logs and JSON lines."""
