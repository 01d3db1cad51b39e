"""Readers, writers, schemas and table loading."""
