"""Data sources and sinks: buckets, topics, databases and Parquet tables."""
