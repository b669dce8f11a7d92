"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
:mod:`monthpanel.llm.queries` applies them to the standard corpus tables.
"""
