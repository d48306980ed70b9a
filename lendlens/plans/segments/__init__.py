"""Jobs that segment card accounts by behaviour."""
