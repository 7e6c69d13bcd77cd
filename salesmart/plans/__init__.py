"""Whole jobs: read the stored tables from a folder, run an operator, return the result."""
