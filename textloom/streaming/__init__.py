"""Streaming jobs and the exactly-once tables they write."""

__all__ = [
]
