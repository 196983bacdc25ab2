"""Marketing reports on customers, campaigns, TV exposure and the catalog."""
