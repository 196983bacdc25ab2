"""Finance reports: cash, ledger, payables and receivables."""
