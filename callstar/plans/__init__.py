"""Pipelines and queries composed from the operators."""
