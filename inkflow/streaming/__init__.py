"""Structured Streaming forms of the jobs: landed files are read as they arrive.

Each stream keeps its progress in a checkpoint under the shared checkpoint
folder and commits its results through ``foreachBatch`` into versioned tables
or logs keyed by date, so a restarted stream neither loses nor repeats work.
"""
