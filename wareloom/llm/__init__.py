"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names, returns DataFrames, and
runs as Spark jobs; nothing else in the library depends on this subpackage.
"""
