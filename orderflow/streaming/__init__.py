"""Structured Streaming versions of the shop's continuous jobs.

Every job reads its table as a file stream, checkpoints its progress and
state, and writes through an exactly-once sink, so a restart neither loses
nor repeats output.  ``run_to_completion`` drives a job over everything
currently in its source (``availableNow``); in production the same job
runs with a processing-time trigger.
"""
