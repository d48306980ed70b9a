"""Point-in-time features and labels: features use only past events, and labels use only future events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.dates import to_day, month_index
from lendlens.functions.numeric import indicator
from lendlens.operators.core.joins import aggregate_prior_history
from lendlens.operators.core.reshape import alias_columns
from lendlens.runtime import materialize


def add_recency_features(
    observations: DataFrame,
    events: DataFrame,
    by: str,
    at: str,
    occurred_at: str,
    item: str,
) -> DataFrame:
    """Add features to each observation from the events with the same ``by`` key that occurred strictly before it.

    Adds ``n_events``, the distinct ``n_items``, and the calendar days since the first and the last event.
    """
    event_counts = materialize(
        events.groupBy(by, item, occurred_at).agg(F.count("*").alias("events"))
    )
    # Counting an item only at its first occurrence turns the distinct count into a running sum.
    first_occurrences = (
        event_counts.dropna(subset=[item])
        .groupBy(by, item)
        .agg(F.min(occurred_at).alias(occurred_at))
    )
    history = event_counts.withColumn("day", to_day(occurred_at)).unionByName(
        first_occurrences.withColumn("new_items", F.lit(1)), allowMissingColumns=True
    )
    aggregated = aggregate_prior_history(
        observations,
        history,
        by,
        at,
        occurred_at,
        n_events=("sum", "events"),
        n_items=("sum", "new_items"),
        first_day=("min", "day"),
        last_day=("max", "day"),
    )
    recency_cols = alias_columns(
        tenure_days=F.datediff(to_day(at), "first_day"),
        days_since_last=F.datediff(to_day(at), "last_day"),
    )
    return aggregated.select(
        *observations.columns, "n_events", "n_items", *recency_cols
    )


def event_within_horizon(
    event: Column, by: str, month: str, horizon: int, last_month_number: int | None
) -> Column:
    """Return a label that is 1 if ``event`` occurs in the next ``horizon`` months.

    Otherwise the label is 0, or null if the horizon extends past the last observed month (right-censored).
    Expects a panel with one row per ``by`` key and month. Each window partition is therefore bounded by the
    number of months, so a plain window is safe.
    """
    horizon_window = (
        Window.partitionBy(by).orderBy(month_index(month)).rangeBetween(1, horizon)
    )
    is_fully_observed = month_index(month) + horizon <= F.lit(last_month_number)
    return F.when(F.max(indicator(event)).over(horizon_window) == 1, 1).when(
        is_fully_observed, 0
    )
