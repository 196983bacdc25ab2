"""Sales reports on products, sellers, payments and cancellations."""
