"""Sales tax (ICMS) and e-invoice status reports."""
