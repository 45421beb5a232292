"""Streaming tables updated between monthly closes as orders and receivables arrive."""
