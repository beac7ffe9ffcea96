"""End-to-end jobs that read from storage, chain operators, write their results and are safe to rerun."""
