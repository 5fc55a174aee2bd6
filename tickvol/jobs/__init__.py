"""Batch jobs that combine operators and models to write tables and reports."""
