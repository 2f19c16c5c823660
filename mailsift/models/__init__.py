"""Trained classifiers and zero-shot scorers."""
