"""Core utilities for all jobs: shared storage, scratch tables, skew-safe joins and Arrow batching."""
