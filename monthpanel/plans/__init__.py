"""Plans of the monthly snapshot engine."""
