"""Numeric expressions that propagate nulls instead of raising errors."""

import math
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ASCII decimal with an optional sign, decimal point and exponent. Only spaces are allowed as padding.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null. A plain cast would also accept '20d' and 'inf'."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_exact_number(text: Column) -> Column:
    """Parse ``text`` losslessly into a struct of ``negative``, the significant ``digits`` and their ``power`` of ten.

    Unlike ``parse_number``, this never rounds: structs are equal only if the numbers are, at any precision.
    """
    mantissa = F.regexp_extract(text, r"[0-9.]++", 0)
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE]([+-]?[0-9]++)", 1).try_cast("double"), F.lit(0.0)
    )
    unpadded = F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    digits = F.rtrim(unpadded, F.lit("0"))
    power = (
        exponent
        + F.length(unpadded)
        - F.length(digits)
        - F.length(F.regexp_extract(mantissa, r"\.(.*)", 1))
    )
    fields = {
        "negative": F.ltrim(text).startswith("-") & (digits != ""),
        "digits": digits,
        "power": F.when(digits != "", power).otherwise(0.0),
    }
    return F.when(
        parse_number(text).isNotNull(),
        F.struct(*(field.alias(name) for name, field in fields.items())),
    )


def number(value: float | None) -> Column:
    """Create a nullable double literal."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def linear_combination(
    values: Iterable[Column], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return ``intercept`` plus the weighted sum of ``values``."""
    products = (
        value * float(weight) for value, weight in zip(values, weights, strict=True)
    )
    return total([number(intercept), *products])


def clip_lower(value: Column, lower: float) -> Column:
    """Clip ``value`` to a minimum of ``lower``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).otherwise(value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def clipped_ratio(
    numerator: Column, denominator: Column, lower: float, upper: float
) -> Column:
    """Return the ratio clipped to ``[lower, upper]``, or null unless the denominator is positive."""
    return clip(numerator / F.when(denominator > 0, denominator), lower, upper)


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-logit))


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def count_where(
    columns: Iterable[str], predicate: Callable[[Column], Column]
) -> Column:
    """Count the ``columns`` that satisfy ``predicate`` in each row."""
    return total(indicator(predicate(F.col(column))) for column in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all ``columns`` are non-null in each row."""
    return reduce(operator.and_, (F.isnotnull(column) for column in columns))


def first_match(rules: Mapping[object, Column], otherwise: object = None) -> Column:
    """Return the name of the first rule that a row matches, as in a rule-based lending policy."""
    return F.coalesce(
        *(F.when(rule, name) for name, rule in rules.items()), F.lit(otherwise)
    )


def translate(value: Column, mapping: Mapping, otherwise: object = None) -> Column:
    """Map ``value`` through a small lookup dictionary, which may have ``None`` as a key."""
    cases = (F.when(value.eqNullSafe(F.lit(old)), new) for old, new in mapping.items())
    return F.coalesce(*cases, F.lit(otherwise))


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of distinct ``edges`` strictly below ``value``, so bins are right-inclusive."""
    above_edge_flags = (indicator(value > edge) for edge in sorted(set(edges)))
    return F.when(value.isNotNull(), total([F.lit(0), *above_edge_flags]))


def to_fraction(threshold: float | Fraction) -> Fraction:
    """Convert a threshold such as 0.03 to an exact fraction, without floating-point representation error."""
    return Fraction(str(threshold))


def wide(count: Column) -> Column:
    """Cast a count to ``decimal(38, 0)`` so that products of counts do not overflow or lose precision."""
    return count.cast("decimal(38, 0)")


def ratio_at_least(
    numerator: Column, denominator: Column, threshold: float | Fraction
) -> Column:
    """Check whether a ratio of counts is at least ``threshold``, using exact arithmetic."""
    fraction = to_fraction(threshold)
    return (
        wide(numerator) * fraction.denominator >= wide(denominator) * fraction.numerator
    )
