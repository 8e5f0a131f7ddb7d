"""Readers and writers: input tables, JSON and CSV trees, SAS files, code dictionaries, JDBC."""
