"""Batch jobs that write data: extracts, loads, table maintenance and dashboard publishing."""
