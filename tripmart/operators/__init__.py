"""Composable DataFrame transformations used by jobs and reports."""
