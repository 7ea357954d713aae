"""Jobs that prepare text and vectors for training language models.

Each module holds one operator on DataFrames with general column arguments;
:mod:`panelforge.llm.jobs` applies them to the tables of a folder.
"""
