"""Structured Streaming versions of the event jobs: the same operators over event streams."""
