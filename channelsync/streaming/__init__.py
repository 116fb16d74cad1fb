"""Structured Streaming versions of the jobs.

Each stream reads a table folder as a file stream and processes every micro-batch with
``foreachBatch``. A batch's id is the id of its run: its outputs count once the run's record is
written, and a finished batch isn't repeated after a restart.
"""
