"""Readers and writers: source tables, CSV landing, file listings, catalog and JDBC."""
