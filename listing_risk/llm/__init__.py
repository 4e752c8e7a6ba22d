"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents, reads only the id and text columns it is told
to use, and returns a DataFrame of its own columns keyed by the id, so further columns of the
input never clash with it. Ids are expected to be unique; each operator's docstring says what
rows without an id or a text become. ``jobs`` applies the operators to a folder of tables.
"""
