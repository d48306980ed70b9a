"""Score and model evaluation. Label 1 is the bad outcome; rows scoring at or above the threshold are flagged."""
