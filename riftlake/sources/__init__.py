"""Readers and writers: bronze and lake tables (Parquet), JSON documents and JDBC warehouses."""
