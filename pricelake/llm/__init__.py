"""Operators that prepare a text corpus for training language models.

Unless stated otherwise, they take DataFrames of documents with ``doc_id`` and ``text`` columns.
Columns that an operator adds replace input columns of the same name; no other name is reserved.
The rest of the library does not depend on this subpackage.
"""
