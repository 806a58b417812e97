"""Structured Streaming jobs.

Each job reads topic folders as streams and keeps its results in kept tables
(:mod:`keyedflow.sources.kept`), committed once per micro-batch id so that a
batch replayed after a failure changes nothing.  Jobs return their started
queries; the ``*_job`` functions run a stream over everything available,
wait for it, and return the kept result.
"""
