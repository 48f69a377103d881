"""Master data for account holders and merchants."""
