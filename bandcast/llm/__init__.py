"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Operators that add columns keep all input
columns, except that an added column replaces an input column of the same name.
"""
