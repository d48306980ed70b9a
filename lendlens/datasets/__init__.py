"""Load, profile, model and score arbitrary CSV files with a header. No column names or types are hard-coded."""
