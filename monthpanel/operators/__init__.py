"""Operators of the monthly snapshot engine."""
