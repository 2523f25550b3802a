"""Read-only analyses, grouped by subject.

Each analysis is a DataFrame transformation, so it works on both warehouse tables and source
datasets. An accompanying named query takes `(spark, data_dir)` and runs it on the datasets in
that directory.
"""
