"""Dashboard metrics for any selection of months."""
