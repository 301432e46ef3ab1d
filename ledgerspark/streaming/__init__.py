"""Structured Streaming versions of the report and ingest jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating input, and writes its
result with per-key replacement so that replaying a micro-batch after a
failure gives the same table.
"""
