"""Ready-made queries: each takes a session and the folder holding the Parquet tables.

A query that writes tables, reports or a model also takes a `store_dir` to keep them in. Run again
with the same one, it replaces or continues its earlier work. Each query needs a folder of its own.
"""
