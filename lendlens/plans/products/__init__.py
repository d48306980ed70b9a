"""Jobs that analyse product holdings, product usage and campaign response."""
