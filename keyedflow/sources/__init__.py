"""Readers for raw topic dumps in the fixed record envelope."""

from keyedflow.sources.topics import (
    ENVELOPE,
    TOPICS,
    distinct_records,
    read_topic,
    read_topic_stream,
    topic_glob,
    topic_path,
)

__all__ = ["ENVELOPE", "TOPICS", "distinct_records", "read_topic", "read_topic_stream", "topic_glob", "topic_path"]
