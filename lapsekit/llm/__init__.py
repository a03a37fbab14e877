"""Operators that prepare text corpora for language-model training.

Each operator takes and returns DataFrames.  ``lapsekit.llm.queries`` applies
them to a folder of tables; nothing outside this subpackage imports it.
"""
