"""Prepare a text corpus for language model training.

The operators take and return DataFrames; ``plans`` applies each to a directory of tables. Nothing
else in the library depends on this package.
"""
