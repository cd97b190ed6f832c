"""Classifier training, persistence and message scoring on Spark."""
