"""Loan application jobs: exploratory analysis, missing values, feature preparation and the credit study."""
