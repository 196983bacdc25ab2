"""Order fulfilment reports: warehouse processing, delivery and returns."""
