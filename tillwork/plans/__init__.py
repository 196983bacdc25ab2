"""Job discovery, argument parsing and execution."""
