"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes streaming DataFrames and a checkpoint directory and returns the running query. Without an
``interval``, it processes the available data and stops. On restart, it resumes from the checkpoint.
"""
