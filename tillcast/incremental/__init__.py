"""Incremental loads for stored tables.

Each function writes one load to a ``Store`` and commits it. Loads are atomic and idempotent: an interrupted load leaves
no partial results, and a rerun changes no values.
"""
