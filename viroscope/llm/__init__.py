"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and one job
``job(spark, folder)`` that applies it to a whole table of ``folder``.
"""
