"""Operators that prepare text corpora and embeddings for training language models."""

from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)
