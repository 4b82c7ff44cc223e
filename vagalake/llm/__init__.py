"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Analysis operators return a separate
DataFrame, and filtering operators return the input columns unchanged, so additional input columns may have any
name.
"""
