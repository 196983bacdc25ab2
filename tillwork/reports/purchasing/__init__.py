"""Reports on supplier purchases, replenishment needs and expected deliveries."""
