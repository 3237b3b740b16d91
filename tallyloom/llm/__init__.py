"""Corpus preparation for language model training: cleaning, deduplication, tokenization, packing.

Text operators take a DataFrame with an integer `doc_id` and a string `text`. Reporting operators
return `doc_id` and their result columns, and read only the columns they specify. Operators that
filter or transform, such as `filter_documents_by_quality`, return the input columns. In both
cases, extra input columns may have any name, including the name of a result column.

Nothing else in the library imports this package.
"""
