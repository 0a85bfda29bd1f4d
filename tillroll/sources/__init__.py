"""Readers: staging and star tables, landed CSV text, CSV files and JDBC tables."""
