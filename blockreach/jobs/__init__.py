"""Jobs that run operators and write the results to caller-supplied locations."""
