"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take DataFrames of documents with a `text` column and, where rows reference each other, an
integer `doc_id`. Output columns overwrite input columns of the same name; all other columns are preserved.
Nothing else in the library depends on this package.
"""
