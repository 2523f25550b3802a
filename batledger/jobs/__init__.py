"""Batch jobs that write tables, reports and exports.

Each job takes a `Warehouse` and input DataFrames, and is safe to rerun after a failure.
Each also has a `(spark, data_dir)` wrapper that runs it on a temporary warehouse built from a
folder of datasets and returns the result: a dry run that modifies no real table.
"""
