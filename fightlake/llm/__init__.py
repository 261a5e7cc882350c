"""Operators that prepare text, vectors and web archives for model training.

Each module holds one operator on DataFrames; `queries` applies them to a
folder of tables.
"""
