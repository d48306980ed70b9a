"""Daily metrics and alerts that are emitted once, when their window closes, and never updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.aggregates import share
from lendlens.functions.dates import before, to_day
from lendlens.functions.numeric import is_true
from lendlens.jobs import job
from lendlens.operators.core.joins import lookup
from lendlens.plans.decisions.oversight import LIVE_SCORE
from lendlens.plans.decisions.quality import is_probability
from lendlens.plans.policy import BASELINE_END, DECLINE_THRESHOLD
from lendlens.runtime import create_small_df, run_in_parallel
from lendlens.sources.store import Store
from lendlens.sources.tables import CREDIT_DECISIONS
from lendlens.streaming.replay import LogReplayer
from lendlens.streaming.sinks import write_batches
from lendlens.streaming.windows import aggregate_closed_windows, deduplicate_stream

DECISION_KEY = CREDIT_DECISIONS.key
WATERMARK_DELAY = "48 hours"
ALERT_Z_THRESHOLD = 2
ROUNDING_TOLERANCE = 1e-9


def _add_alert_columns(daily_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("channel").alias("_channel")
    baseline_rate = F.col("baseline_rate")
    max_deviation = (
        ALERT_Z_THRESHOLD * F.sqrt(baseline_rate * (1 - baseline_rate) / F.col("n"))
        + ROUNDING_TOLERANCE
    )
    return lookup(
        daily_df.select("*", join_key),
        baseline_df.select(join_key, baseline_rate),
        ["_channel"],
    ).select(
        to_day("window_start").alias("decision_date"),
        *("channel", "n", "decline_rate", baseline_rate),
        is_true(F.abs(F.col("decline_rate") - baseline_rate) > max_deviation).alias(
            "alert"
        ),
    )


@job(
    "decision_date date, channel string, n bigint, decline_rate double, baseline_rate double, alert boolean"
)
def stream_closed_day_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 4
) -> DataFrame:
    """Emit each channel's daily decline rate when the window closes, with an alert if it deviates from the baseline.

    The decision log is replayed in ``logged_at`` order, in at least ``batches`` micro-batches. Only decisions logged
    within 48 hours are counted, and the watermark closes a day once such a decision is 48 hours past its end, so none
    is dropped as late. An alert is a deviation of over two standard errors from ``baseline``, fixed on the first run.

    Appends to ``closed_days`` and to ``untimely`` (the excluded decisions). Also writes ``untimely_count`` and
    ``state_sizes``, the number of state store rows after each micro-batch.
    """
    store = Store(spark, out)
    is_declined = F.col(LIVE_SCORE) >= DECLINE_THRESHOLD
    log_df = CREDIT_DECISIONS.delivered(spark, data_dir).select(
        DECISION_KEY, "decided_at", "logged_at", "channel", LIVE_SCORE
    )
    if not store.has("baseline"):
        baseline_period_df = log_df.where(
            is_probability(LIVE_SCORE) & before("decided_at", BASELINE_END)
        ).distinct()
        store.write(
            "baseline",
            baseline_period_df.groupBy("channel").agg(
                share(is_declined).alias("baseline_rate")
            ),
        )
    baseline_df = store.read("baseline")

    decisions_df = (
        LogReplayer(log_df, "logged_at", store)
        .catch_up(batches)
        .where(is_probability(LIVE_SCORE))
    )
    logged_at = F.col("logged_at")
    decided_at = F.col("decided_at")
    is_on_time = (decided_at <= logged_at) & (
        logged_at < decided_at + F.expr(f"INTERVAL {WATERMARK_DELAY}")
    )
    metrics = {"n": F.count("*"), "decline_rate": share(is_declined)}
    daily_df = aggregate_closed_windows(
        decisions_df.where(is_on_time),
        DECISION_KEY,
        "decided_at",
        "1 day",
        WATERMARK_DELAY,
        ["channel"],
        **metrics,
    )
    excluded_df = deduplicate_stream(
        decisions_df.where(~is_on_time), DECISION_KEY, "logged_at", WATERMARK_DELAY
    ).select(log_df.columns)
    state_sizes, _ = run_in_parallel(
        lambda: write_batches(
            daily_df,
            store,
            lambda batch_df: {"closed_days": _add_alert_columns(batch_df, baseline_df)},
            stateful=True,
        ),
        lambda: write_batches(
            excluded_df,
            store,
            lambda batch_df: {"untimely": batch_df},
            stateful=True,
            progress="late_progress",
        ),
    )
    store.write_all(
        untimely_count=store.read_all("untimely", f"{DECISION_KEY} bigint").agg(
            F.count("*").alias("n")
        ),
        state_sizes=create_small_df(
            spark, state_sizes, "batch bigint, state_rows bigint"
        ),
    )
    return store.read_all("closed_days", stream_closed_day_alerts.schema)
