"""Margin and markup reports. All use current cost, not the cost at the time of sale."""
