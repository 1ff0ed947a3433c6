"""Corpus operators for language-model training data.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to the tables of a data folder.  Nothing else in the
library imports this package.
"""
