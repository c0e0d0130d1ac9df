"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Document operators require an integer ``doc_id`` column and a
``text`` column, both of which may contain nulls or duplicates. Other columns may have any name:
operators that filter or rewrite documents preserve them, and operators that add a column overwrite
any existing column of the same name.

Nothing else in ``tillhouse`` depends on this package.
"""
