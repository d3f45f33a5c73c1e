"""Batch and streaming readers for tables, landing zone JSON Lines and folders of CSV files."""
