"""Card portfolio jobs: data loading, and payment and default modelling."""
