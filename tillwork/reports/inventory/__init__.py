"""Inventory reports: stock levels, stock movements and product listings."""
