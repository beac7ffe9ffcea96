"""DataFrame transformations. They write only to temporary tables."""
