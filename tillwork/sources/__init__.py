"""Reading the back-office tables and publishing results."""
