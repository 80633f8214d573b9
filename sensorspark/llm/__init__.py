"""Operators that prepare text for training language models.

Each module holds one operator: a function over DataFrames with its own
parameters, and a job ``(spark, root)`` that applies it to the whole table.
"""
