"""Operators for preparing language-model training text.

Each module holds one operator over a DataFrame of documents, pages or
conversations, and the job that applies it to a folder of tables.
"""
