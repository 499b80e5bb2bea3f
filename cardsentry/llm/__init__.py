"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, decontaminate, archive, count and pack documents. A corpus is a DataFrame
with an integer `doc_id` and a string `text`. Operators that evaluate each document independently
return their input with new columns, which replace any input columns of the same names. The rest of
the library does not depend on this package.
"""
