"""Structured Streaming versions of the batch jobs.

Each job takes streaming DataFrames and returns an unstarted writer, so the caller chooses the
source and trigger. A companion ``stream_*`` function replays stored tables through the job to
backfill it with historical data.

Spark's state store processes each key in a single task, which a hot key such as a pooled card would
overload. Per-card and per-terminal state is therefore stored in regular tables, committed together
with each micro-batch's output.
"""
