"""Operators that turn a raw text corpus into training data, each a function over DataFrames.

Nothing else in the library imports this package; ``cyclelens.llm.jobs`` holds
the jobs over stored tables.
"""
