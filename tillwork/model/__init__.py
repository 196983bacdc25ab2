"""Business definitions shared across jobs: document status, payments, stock and pricing."""
