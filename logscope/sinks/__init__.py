"""Sinks: text and Parquet files, relational databases over JDBC, key-value
stores, and a stored report merged by day."""
