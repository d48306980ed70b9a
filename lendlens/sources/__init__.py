"""Source table readers and storage for reports, state and fitted models."""
