"""Sources of the monthly snapshot engine."""
