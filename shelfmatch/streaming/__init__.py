"""Structured Streaming jobs that update tables as ratings, requests and vectors arrive.

Each job takes any streaming DataFrame and a ``StreamingJob``, and returns its output table. The ``stream_*``
functions run a job on a source directory, or on an archived table replayed in several micro-batches.
"""
