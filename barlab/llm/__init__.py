"""Operators for preparing language-model training text and embeddings at scale."""
