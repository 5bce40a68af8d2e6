"""Structured Streaming jobs that incrementally update tables as records arrive.

Each job processes all available data, returns its table and stops; schedule it as often as needed. The checkpoint
is stored in the output directory, so the next run with that directory resumes from it, even after a crash.
Late records are never dropped, and results do not depend on arrival order or ``files_per_batch``, except for
incrementally trained models.
"""
