"""Batch jobs that load source extracts into bronze, silver and gold, and maintain those layers."""
