"""Structured Streaming jobs: micro-batch writers, fan-out to sinks, state, merged tables."""

from spindle.streaming.merge import KeyedMergeSink, read_merged
from spindle.streaming.state import SequenceCheckSink, status_updates, stream_drop_duplicates, stream_sequence_check

__all__ = [
    "KeyedMergeSink",
    "SequenceCheckSink",
    "read_merged",
    "status_updates",
    "stream_drop_duplicates",
    "stream_sequence_check",
]
