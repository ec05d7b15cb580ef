"""Streaming jobs.

Till lines are counted no matter how late they arrive, so a watermark could never evict state. State is therefore kept
in stored tables rather than on the executors: each micro-batch is aggregated, merged with the existing rows for its
keys and committed as one load.

Each module provides ``StreamJob`` objects, which stream from a landing folder, and ``job(spark, data_dir)`` entry
points, which run such a stream over all unprocessed rows of an input table and return its output table.
"""
