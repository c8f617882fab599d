"""Operators that prepare text corpora for training language models.

Every module holds one operator with its general interface and the job
that applies it to a folder of tables.  Texts are processed whole; a null
text counts as an empty one unless a docstring says otherwise.
"""
