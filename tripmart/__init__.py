"""Clean monthly taxi trip files, load them into a star schema and build reports with Spark."""

__version__ = "0.1.0"
