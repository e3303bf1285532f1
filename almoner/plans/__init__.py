"""Batch jobs that compose operators and reports and write the results to a workspace."""
