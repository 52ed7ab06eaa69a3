"""Readers and writers for input tables, source CSV files, the review store and report directories."""
