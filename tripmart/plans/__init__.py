"""Batch jobs that load raw trip files into the warehouse and maintain its tables."""
