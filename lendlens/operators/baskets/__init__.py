"""Market basket analysis and sequential pattern mining. Ratio thresholds are compared exactly, using counts."""
