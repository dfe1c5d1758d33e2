"""Classifier training, persistence and scoring."""
