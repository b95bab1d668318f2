"""Operators for preparing language-model training data: scoring, filtering,
de-duplicating, tokenizing, sharding and packing tables of documents."""
