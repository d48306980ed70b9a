"""Jobs that process customer history."""
