"""Readers and writers: trip files, the zone CSV, the warehouse, CSV exports and JDBC."""
