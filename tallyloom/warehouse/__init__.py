"""Source loads and maintenance for the star schema warehouse."""
