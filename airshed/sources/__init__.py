"""Readers and writers for the feed, CSV histories, keyed tables, result documents and the model registry."""
