"""Preparing text corpora for language-model training: one module per operation.

Every operation is a function from DataFrames to a DataFrame.  ``jobs`` binds
them to the stored ``documents``, ``labels`` and ``pages`` tables with
production parameters.
"""
