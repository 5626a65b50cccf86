"""Preparation of language-model training data: text corpora, web archives and conversations.

Each module holds one operator (a function on DataFrames) and the job that
applies it to a table of the data folder.  Nothing outside this subpackage
imports it.
"""
