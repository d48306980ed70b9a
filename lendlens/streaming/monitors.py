"""Incrementally updated monitoring metrics for live decisions.

Rows are filtered on their own values rather than by a watermark, so results do not depend on batch size or
arrival order. The aggregates stay small because they are grouped by calendar period.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.aggregates import share
from lendlens.functions.dates import before, to_day, period_start
from lendlens.functions.numeric import is_true
from lendlens.jobs import job
from lendlens.operators.core.reshape import alias_columns
from lendlens.operators.evaluate.fairness import distribution_drift
from lendlens.plans.decisions.oversight import LIVE_SCORE
from lendlens.plans.decisions.quality import is_probability
from lendlens.plans.policy import (
    BASELINE_END,
    DECLINE_THRESHOLD,
    FEMALE,
    MALE,
    ROUTING_THRESHOLD,
)
from lendlens.runtime import create_small_df, materialize
from lendlens.sources.store import Store
from lendlens.sources.tables import COMPLAINTS, CREDIT_DECISIONS
from lendlens.streaming.sinks import (
    MAX_FILES_PER_BATCH,
    DeduplicationLedger,
    write_batches,
)

ALLOWED_DELAY = "INTERVAL 48 HOURS"


def _read_latest_or_empty(store: Store, name: str, schema: str) -> DataFrame:
    """Read the latest version of a monitor's table, or return an empty DataFrame if no file has been processed yet."""
    return (
        store.read(name, schema)
        if store.has(name)
        else create_small_df(store.spark, [], schema)
    )


@job(
    "week_start date, desk string, n bigint, share double, low_share double, baseline_share double, share_shift double"
)
def stream_routing_monitor(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Track the complaint router's weekly desk distribution against the baseline, and its low-confidence rate.

    Complaints logged more than 48 hours after receipt are excluded. Each micro-batch writes a new version
    of ``weekly_figures`` and of the ``late_rows`` count.
    """
    store = Store(spark, out)
    baseline_period_df = COMPLAINTS.read(spark, data_dir).where(
        before("received_at", BASELINE_END)
    )
    baseline_df = materialize(
        baseline_period_df.groupBy("desk").agg(F.count("*").alias("n"))
    )
    is_late = F.col("logged_at") > F.col("received_at") + F.expr(ALLOWED_DELAY)
    is_confident = is_true(
        ~F.isnan("desk_confidence") & (F.col("desk_confidence") >= ROUTING_THRESHOLD)
    )
    counts_df = (
        COMPLAINTS.stream(spark, data_dir, files_per_batch)
        .groupBy(
            period_start("received_at", "week").alias("week_start"),
            "desk",
            is_late.alias("too_late"),
        )
        .agg(*alias_columns(n=F.count("*"), low_share=share(~is_confident)))
    )

    def compute_metrics(totals_df: DataFrame) -> dict[str, DataFrame]:
        on_time_df = totals_df.where(~F.col("too_late")).drop("too_late")
        return {
            "weekly_figures": distribution_drift(
                on_time_df, "week_start", "desk", baseline_df
            ),
            "late_rows": totals_df.where("too_late").agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n")
            ),
        }

    write_batches(counts_df, store, compute_metrics, mode="complete")
    return _read_latest_or_empty(store, "weekly_figures", stream_routing_monitor.schema)


@job(
    "decision_date date, n bigint, n_unscored bigint, mean_score double, decline_rate double, male_rate double, "
    "female_rate double, parity_gap double"
)
def stream_fairness_monitor(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Update the daily decline rates by sex, and the parity gap between them, as decisions are logged.

    Decisions are deduplicated and counted on their decision date, however late they arrive. Each micro-batch merges
    its new decisions into the stored totals and writes a new version of ``daily_rates``, with one row per day.
    """
    store = Store(spark, out)
    score = F.when(is_probability(LIVE_SCORE), F.col(LIVE_SCORE))
    group_filters = {
        "decline": F.lit(True),
        "male": F.col("sex") == MALE,
        "female": F.col("sex") == FEMALE,
    }
    sums = {
        "n": F.count("*"),
        "n_unscored": F.count_if(score.isNull()),
        "score_sum": F.sum(score),
    }
    rates = {"mean_score": F.try_divide("score_sum", "decline_of")}
    for name, in_group in group_filters.items():
        sums[f"{name}_count"] = F.count_if(in_group & (score >= DECLINE_THRESHOLD))
        sums[f"{name}_of"] = F.count_if(in_group & score.isNotNull())
        rates[f"{name}_rate"] = F.try_divide(f"{name}_count", f"{name}_of")
    rates["parity_gap"] = rates["male_rate"] - rates["female_rate"]

    def update_daily_rates(batch_df: DataFrame) -> dict[str, DataFrame]:
        daily_df = batch_df.groupBy("decision_date").agg(*alias_columns(**sums))
        if store.has("daily_rates"):
            combined_df = daily_df.unionByName(
                store.read("daily_rates").select(daily_df.columns)
            )
            daily_df = combined_df.groupBy("decision_date").agg(
                *(F.sum(name).alias(name) for name in sums)
            )
        return {"daily_rates": daily_df.withColumns(rates)}

    decisions_df = CREDIT_DECISIONS.stream(spark, data_dir, files_per_batch).select(
        CREDIT_DECISIONS.key,
        to_day("decided_at").alias("decision_date"),
        "sex",
        LIVE_SCORE,
    )
    write_batches(
        decisions_df,
        store,
        update_daily_rates,
        ledger=DeduplicationLedger(CREDIT_DECISIONS.key, "decision_date"),
    )
    return _read_latest_or_empty(store, "daily_rates", stream_fairness_monitor.schema)
