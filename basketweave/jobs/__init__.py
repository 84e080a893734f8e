"""Idempotent batch jobs that read input paths, run the operators and publish tables."""
