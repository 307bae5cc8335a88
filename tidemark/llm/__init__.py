"""Operators that prepare large text corpora for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
a general interface; ``queries`` applies them to a folder of tables.
"""
