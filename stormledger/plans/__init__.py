"""DataFrame transformations and reports, grouped by domain.

Each module has DataFrame-to-DataFrame transformations shared by the batch and streaming jobs, and reports:
functions of ``(spark, inputs)`` that apply them to the input tables. None of them modifies a table, though
a few write intermediate results to scratch storage.
"""
