"""Curate image datasets on Spark: clean, caption, tag, deduplicate, publish and audit."""

__version__ = "0.1.0"
