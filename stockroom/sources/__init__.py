"""Readers and writers: warehouse tables, delimited text, XML, Parquet,
JSON, Avro, JDBC, object listings and blob tables."""
