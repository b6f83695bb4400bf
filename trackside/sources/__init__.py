"""Data sources and sinks: the API, topics, keyed tables and Parquet datasets."""
