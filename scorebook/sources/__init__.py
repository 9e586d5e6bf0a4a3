"""Readers and writers for input feeds, CSV files, landed extracts and versioned tables."""
