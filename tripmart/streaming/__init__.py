"""Structured Streaming jobs that incrementally process trip files from a landing directory.

Every job takes the landing directory and a dedicated output directory, which also holds its
checkpoint. Restarting with the same directories resumes from that checkpoint. No job uses a
watermark: a month that arrives a year late is still included.
"""
