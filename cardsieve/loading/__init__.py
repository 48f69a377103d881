"""Load raw feed lines into typed tables and audit the results."""
