"""Predefined queries: each takes a SparkSession and a data directory and returns one DataFrame.

Intermediate outputs are written to a new directory in the cluster's shared scratch space. To keep
them, call the job in :mod:`riskweave.plans` or :mod:`riskweave.streaming` with your own output directory.

Each ``*_sql`` module holds the DuckDB SQL equivalents of its sibling module's queries, used as references in tests.
"""
