"""Jobs: read tables, run operators, write results."""
