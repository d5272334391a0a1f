"""Batch jobs that populate the warehouse: extract, transform, load, validate and their variants."""
