"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, mix and tokenize it.

The operators take DataFrames of documents (`doc_id`, `text`) or embeddings (`vec_id`, `embedding`), and `queries`
applies them to a data directory. Operators that add columns overwrite input columns of the same name and pass all
others through.
"""
