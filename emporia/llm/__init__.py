"""Text operators for preparing language-model training data.

Each module holds one operator: a function that takes DataFrames and returns
one. ``queries`` applies them to the tables ``documents``, ``pages``,
``benchmark`` and ``labels`` of a folder.
"""
