"""Structured Streaming jobs that incrementally update a warehouse's tables and journals.

Each `start_*_stream` function starts the queries for one job and returns them. Checkpoints are
stored in the warehouse, so a restarted job resumes where it left off. Late data is never dropped,
and results do not depend on batch boundaries, arrival order, duplicates or restarts.

Each job has a companion function that takes `(spark, data_dir)`, replays a full dataset through
the job in a temporary warehouse and returns the final state.
"""
