"""Structured Streaming jobs that update warehouse tables as files land.

Each ``start_...`` function takes a ``Warehouse`` and a ``TriggerConfig``, and resumes from its checkpoint in
that warehouse. A companion function taking ``(spark, inputs)`` processes all available input into a scratch
warehouse and returns the final table.
"""
