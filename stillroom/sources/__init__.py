"""Readers and writers for directory trees, manifests, the partitioned dataset and per-run records."""
