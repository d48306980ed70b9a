"""Column expressions. They run no action, so they serve batch and streaming plans alike."""
