"""Preparing text corpora for language-model training, one Spark job per step.

Each module holds one operator that takes and returns DataFrames. ``jobs``
applies them to the stored tables.
"""
