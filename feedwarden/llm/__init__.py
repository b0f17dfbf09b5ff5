"""Text corpus preprocessing for language-model training.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators that annotate
documents return every input row with their output columns added; input columns with the same name
are overwritten, and all others pass through. Nothing else in the library depends on
this package.
"""
