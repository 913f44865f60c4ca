"""Batch jobs that read tables from directories, chain the operators and write the results."""
