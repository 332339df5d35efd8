"""Preparation of language-model training data: filtering, deduplication, mixing and tokenizing of documents.

Each module holds one operator over a documents table; ``queries`` applies
them to the tables of a folder. Nothing else in the library needs this package.
"""
