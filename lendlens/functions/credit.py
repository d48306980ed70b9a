"""Loan payment and affordability calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.functions.numeric import clip_lower, clipped_ratio


def instalment(
    amount: Column, term_months: Column, annual_rate: float = 0.06
) -> Column:
    """Return the monthly payment on a flat-rate loan, or null unless the term is positive."""
    return (
        amount
        / F.when(term_months > 0, term_months)
        * (1 + annual_rate * term_months / 12)
    )


def debt_to_income_ratio(
    payment: Column,
    n_existing_loans: Column,
    income: Column,
    payment_per_loan: float = 300.0,
    income_floor: float = 800.0,
    max_ratio: float = 3.0,
) -> Column:
    """Return the ratio of monthly debt payments (the new ``payment`` plus existing loans) to monthly income."""
    return clipped_ratio(
        payment + payment_per_loan * n_existing_loans,
        clip_lower(income, income_floor),
        0.0,
        max_ratio,
    )
