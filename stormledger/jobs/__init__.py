"""Batch jobs that write the warehouse tables. Each is safe to rerun after a failure.

A job is a function that takes a ``Warehouse``. Each has a wrapper that takes ``(spark, inputs)``, runs the
job once in a scratch warehouse and returns the output table.
"""
