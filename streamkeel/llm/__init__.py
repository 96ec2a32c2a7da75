"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames that
works on tables of any size.  ``queries`` applies them to the corpus tables.
Python that runs inside tasks works on Arrow batches; Spark partitions, joins
and shuffles the rows.
"""
