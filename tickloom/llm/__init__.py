"""Text preparation for language-model training: filtering, deduplication, scoring, formatting and packing.

The operators take and return DataFrames; `queries` applies them to the tables of a data folder. Nothing else
in the library depends on this package.
"""
