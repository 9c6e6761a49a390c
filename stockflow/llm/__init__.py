"""Training-data operators: formatting, filtering, near-duplicates, tokens and packing.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a source folder. Nothing else in the library
imports this subpackage.
"""
