"""Preparation of text for language models: tokens, duplicates, search, archives, mixing and scoring.

Every operator takes DataFrames and returns DataFrames.  Texts may be null or
empty; each operator says in its docstring what it returns for them.
"""
