"""Readers for topic logs and raw broker envelopes."""

from streamfold.sources.topics import (
    ARRIVAL,
    distinct_messages,
    read_topic,
    split_not_null,
    table_path,
)

__all__ = [
    "ARRIVAL",
    "distinct_messages",
    "read_topic",
    "split_not_null",
    "table_path",
]
