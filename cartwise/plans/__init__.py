"""Composed jobs: the offline fit, feature table, serving, evaluation and reports."""
