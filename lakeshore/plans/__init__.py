"""Warehouse and lake jobs composed from the operators and functions."""
