"""Operators that turn a raw document corpus into language-model training data.

Every operator takes and returns DataFrames, works on whole texts and on all
rows, and states in its docstring what it does with nulls, empty texts, ties
and repeated rows.
"""
