"""IT service desk workload reports."""
