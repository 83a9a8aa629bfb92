"""Operators that prepare text, web pages and embeddings for model training.

Each module holds one operator with a general interface; `tidelog.llm.jobs`
applies them to a folder of corpus tables.
"""
