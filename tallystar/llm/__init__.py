"""Operators that prepare training data for language models: documents, pages and embeddings."""
