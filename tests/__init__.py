"""Tests for the library. All account holders, identifiers and transactions are synthetic."""
