"""Reusable DataFrame operators: cleaning, ranking and current-state selection."""
