"""Jobs that process complaint text."""
