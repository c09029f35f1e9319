"""Preparation of text corpora for model training: deduplication, filtering, sharding,
tokenisation and vector search, each as a Spark job over ``documents``-like tables."""
