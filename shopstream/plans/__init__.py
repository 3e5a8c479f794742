"""Jobs that read raw tables, run operators and write or return tables."""
