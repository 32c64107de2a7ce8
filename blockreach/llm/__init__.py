"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

The operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``; some also use ``lang`` and
``source``. Unless documented otherwise, each operator

* treats null text as an empty string and never truncates text, regardless of length;
* returns one row per input row, including duplicate rows and rows with null IDs, and no rows for empty input;
* ignores any other columns, regardless of their names. Filters pass them through unchanged.
"""
