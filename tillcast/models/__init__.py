"""Boosted-tree and recurrent forecasters: training, scoring and evaluation as Spark jobs."""
