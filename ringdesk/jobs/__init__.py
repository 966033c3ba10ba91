"""Idempotent batch jobs that read from input paths and maintain output tables."""
