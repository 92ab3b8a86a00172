"""Structured Streaming over a ledger landing folder.

``ledger`` holds the streaming building blocks (source, stream-static match,
stateful aggregations, sinks); ``jobs`` runs each job until the landed files
are consumed and returns its sink's content.
"""
