"""Core operators that stay distributed under data skew: ordering, quantiles, joins and shared numeric aggregations."""
