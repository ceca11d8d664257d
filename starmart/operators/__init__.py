"""Operators: dimension and fact builders, history, quality checks and analytics."""
