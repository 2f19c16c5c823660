"""Operators that prepare documents, conversations and embeddings for language model training.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. Other columns never affect
the result, regardless of name. Texts are processed without truncation, and null text is treated as empty.
"""
