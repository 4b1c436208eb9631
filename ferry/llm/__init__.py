"""Text operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
the tables of a folder.
"""
