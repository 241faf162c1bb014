"""Prepare text and embeddings for language-model training: filter, deduplicate, mix and pack."""
