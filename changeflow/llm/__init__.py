"""Training-data operators over text corpora and crawled pages.

Each module holds one operator with a general interface (DataFrames in and
out); ``jobs`` applies them to the tables ``documents``, ``labels`` and
``pages`` of a folder. Nothing else in the library imports this package.
"""
