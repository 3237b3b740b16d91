"""Business rules as column expressions, so that every job computes them the same way."""
