"""Preparation of language-model training data: filtering, deduplication, privacy,
tokenizing, packing and scoring of documents, each as a Spark job over whole tables.

Nothing else in the library imports this package.
"""
