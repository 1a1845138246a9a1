"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  Text-heavy work runs
in Arrow batches inside Spark tasks; Spark partitions, shuffles and stores the
data.  ``queries`` applies each operator to a folder of tables.
"""
