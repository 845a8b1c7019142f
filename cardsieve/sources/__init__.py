"""Storage backends for tables and messages: Parquet directories, relational databases and topics."""
