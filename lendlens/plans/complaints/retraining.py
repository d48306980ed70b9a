"""Retraining of the complaint router, triggered by metric drift rather than a fixed schedule."""

from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.dates import before, period_start
from lendlens.jobs import job
from lendlens.operators.core.reshape import union_all
from lendlens.operators.evaluate.multiclass import route
from lendlens.operators.text.classify import TextClassifier, fit_logistic
from lendlens.plans.complaints.wording import CATEGORY, complaints
from lendlens.plans.policy import ROUTING_THRESHOLD
from lendlens.runtime import create_small_df, materialize
from lendlens.sources.store import Store

FIRST_MODEL_DATE = date(2025, 1, 1)
DRIFT_THRESHOLD = Fraction(5, 100)
METRICS_SCHEMA = "month_start date, trained_before date, measure string, value double, baseline double, drifted boolean"


@dataclass(frozen=True)
class MonthlyMetrics:
    """One month's route shares and accuracy on labelled complaints, stored as exact fractions."""

    shares: Counter[str]
    accuracy: Fraction | None

    @classmethod
    def of(cls, routed_df: DataFrame) -> Self:
        is_correct = F.col("predicted") == F.col(CATEGORY)
        rows = (
            routed_df.groupBy("route")
            .agg(F.count("*"), F.count(CATEGORY), F.count_if(is_correct))
            .collect()
        )
        routes, route_counts, labelled_counts, correct_counts = zip(*rows)
        shares = Counter(
            {
                name: Fraction(count, sum(route_counts))
                for name, count in zip(routes, route_counts)
            }
        )
        return cls(
            shares,
            (
                Fraction(sum(correct_counts), sum(labelled_counts))
                if any(labelled_counts)
                else None
            ),
        )

    def against(self, baseline: Self) -> list[tuple[str, float, float, bool]]:
        """Return ``(metric, value, baseline, drifted)`` for each route share, and for accuracy if both have it."""
        comparisons = []
        for name in sorted(self.shares | baseline.shares):
            share = self.shares[name]
            baseline_share = baseline.shares[name]
            comparisons.append(
                (
                    f"share of {name}",
                    float(share),
                    float(baseline_share),
                    abs(share - baseline_share) > DRIFT_THRESHOLD,
                )
            )
        if None not in (self.accuracy, baseline.accuracy):
            has_degraded = baseline.accuracy - self.accuracy > DRIFT_THRESHOLD
            comparisons.append(
                (
                    "accuracy",
                    float(self.accuracy),
                    float(baseline.accuracy),
                    has_degraded,
                )
            )
        return comparisons


@job(
    "complaint_id bigint, trained_before date, predicted string, confidence double, route string"
)
def drift_triggered_retraining(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Route complaints from 2025 onwards in monthly batches, retraining after each month with drift.

    A model's first month is its baseline. Drift is a change in any route's share, or a drop in accuracy, of more
    than five percentage points from the baseline. Writes all metrics as ``monthly_figures`` and the drifted ones
    as ``retraining_reasons``, and saves each model as ``router_<date>``.
    """
    store = Store(spark, out)
    corpus = complaints(spark, data_dir)
    month = period_start("received_at", "month")

    def received_before(cutoff_date: date) -> Column:
        return before("received_at", cutoff_date.isoformat())

    def train_router(cutoff_date: date) -> TextClassifier:
        model = fit_logistic(corpus.where(received_before(cutoff_date)), CATEGORY)
        store.save_model(f"router_{cutoff_date}", model)
        return model

    trained_before, router, baseline = (
        FIRST_MODEL_DATE,
        train_router(FIRST_MODEL_DATE),
        None,
    )
    routed_dfs = [create_small_df(spark, [], drift_triggered_retraining.schema)]
    metric_rows = []
    for (start,) in sorted(
        corpus.rows.where(~received_before(FIRST_MODEL_DATE))
        .select(month)
        .distinct()
        .collect()
    ):
        end = (start + timedelta(days=31)).replace(day=1)
        batch = corpus.where(~received_before(start) & received_before(end))
        routing_columns = {
            "trained_before": F.lit(trained_before),
            "route": route("predicted", "confidence", ROUTING_THRESHOLD),
        }
        classified_df = router.classify(batch, [CATEGORY]).drop("probabilities")
        routed_df = materialize(classified_df.withColumns(routing_columns))
        routed_dfs.append(routed_df.drop(CATEGORY))

        metrics = MonthlyMetrics.of(routed_df)
        baseline = baseline or metrics
        comparisons = metrics.against(baseline)
        metric_rows += [
            (start, trained_before, *comparison) for comparison in comparisons
        ]
        if any(drifted for *_, drifted in comparisons):
            trained_before, router, baseline = end, train_router(end), None

    report_df = create_small_df(spark, metric_rows, METRICS_SCHEMA)
    store.write_all(
        monthly_figures=report_df, retraining_reasons=report_df.where("drifted")
    )
    return union_all(routed_dfs)
