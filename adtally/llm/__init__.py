"""Preparation of text corpora for model training: one module per operation, jobs over tables in ``jobs``."""
