"""Storage for job output: published tables and scratch space for intermediate results."""
