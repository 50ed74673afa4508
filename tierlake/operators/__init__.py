"""Reusable DataFrame operators, independent of any data set."""
