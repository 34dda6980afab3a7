"""Repayment models: design matrix, inference, classifiers and model search."""
