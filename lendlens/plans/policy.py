"""Lending policy and modelling constants shared by all jobs."""

TARGET = "defaulted"

# Rows before this date are training data; later rows form the out-of-time test set.
TRAINING_END = "2025-07-01"
# Drift monitors use the period before this date as their baseline.
BASELINE_END = "2024-07-01"

TEST_SHARE = 0.3
FOLDS = (1, 2, 3, 4, 5)

# Cost of lending to a defaulter, relative to the cost of declining a good customer.
FALSE_NEGATIVE_COST = 3
# Credit is declined at or above this default probability.
DECLINE_THRESHOLD = 0.26
# Minimum confidence for routing a complaint automatically, and the thresholds compared in reports.
ROUTING_THRESHOLD = 0.6
REPORTED_THRESHOLDS = (0.0, 0.5, 0.6, 0.7)

MALE, FEMALE = 1, 2
YOUNG_AGE_CUTOFF = 35
