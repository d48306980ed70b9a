"""Fairness audits and drift monitoring for the live (champion) score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.dates import before, period_start
from lendlens.functions.numeric import first_match, translate
from lendlens.jobs import job
from lendlens.operators.core.reshape import melt
from lendlens.operators.evaluate.fairness import (
    group_rates,
    distribution_drift,
    score_drift,
    add_fairness_gaps,
)
from lendlens.operators.evaluate.ranking import thresholds_for_recall
from lendlens.plans.decisions.quality import MODELS, RECALL_PERCENTS, is_probability
from lendlens.plans.policy import (
    BASELINE_END,
    DECLINE_THRESHOLD,
    FEMALE,
    MALE,
    TARGET,
    YOUNG_AGE_CUTOFF,
)
from lendlens.runtime import materialize
from lendlens.sources.tables import CREDIT_DECISIONS

LIVE_SCORE = MODELS["champion"]
GROUP_COLUMNS = ["attribute", "group_name"]


def _load_protected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scored, labelled decisions, unpivoted to one row per protected ``attribute`` (sex, age) with a known group."""
    decisions = CREDIT_DECISIONS.read(spark, data_dir, "sex", "age", LIVE_SCORE, TARGET)
    labelled_df = decisions.where(is_probability(LIVE_SCORE) & F.col(TARGET).isin(0, 1))
    is_young = F.col("age") < YOUNG_AGE_CUTOFF
    group_exprs = {
        "sex": translate(F.col("sex"), {MALE: "male", FEMALE: "female"}),
        "age": first_match(
            {
                f"under_{YOUNG_AGE_CUTOFF}": is_young,
                f"{YOUNG_AGE_CUTOFF}_plus": ~is_young,
            }
        ),
    }
    return melt(
        labelled_df, group_exprs, [LIVE_SCORE, TARGET], *GROUP_COLUMNS, dtype="string"
    ).dropna()


@job(
    "threshold double, attribute string, group_name string, n bigint, base_rate double, decline_rate double, "
    "fpr double, fnr double, score_bias double, parity_gap double, fpr_gap double, fnr_gap double, "
    "calibration_gap double"
)
def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the live score by sex and by age, at the decline threshold and at 0.5.

    The gaps measure demographic parity, equalised odds and calibration. They cannot all be zero when base rates differ.
    """
    decisions = _load_protected_groups(spark, data_dir).withColumn(
        "threshold", F.explode(F.lit([DECLINE_THRESHOLD, 0.5]))
    )
    rates = group_rates(
        decisions, LIVE_SCORE, TARGET, F.col("threshold"), ["threshold", *GROUP_COLUMNS]
    )
    return add_fairness_gaps(rates, ["threshold", "attribute"])


@job(
    "target_percent int, attribute string, group_name string, threshold double, n bigint, decline_rate double, "
    "fpr double, fnr double, parity_gap double, fpr_gap double, fnr_gap double"
)
def equal_recall_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that equalise recall across sex and age groups, and report the resulting fairness gaps.

    Shows how closing the false negative rate gap would affect the other gaps, and how much the thresholds
    would have to differ between groups.
    """
    decisions = materialize(_load_protected_groups(spark, data_dir))
    thresholds = thresholds_for_recall(
        decisions, LIVE_SCORE, TARGET, RECALL_PERCENTS, GROUP_COLUMNS
    )
    group_keys = [*GROUP_COLUMNS, "target_percent", "threshold"]
    rates = group_rates(
        decisions.join(F.broadcast(thresholds.select(*group_keys)), GROUP_COLUMNS),
        LIVE_SCORE,
        TARGET,
        F.col("threshold"),
        group_keys,
    )
    return add_fairness_gaps(rates, ["target_percent", "attribute"])


@job(
    "month_start date, n bigint, decline_rate double, sex_gap double, bad_rate double, gini double, "
    "decline_shift double, gap_shift double, bad_shift double, gini_shift double"
)
def score_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the live score's decline rate, sex gap, default rate and Gini by month, against the baseline period."""
    decisions = CREDIT_DECISIONS.read(
        spark, data_dir, "decided_at", "sex", LIVE_SCORE, TARGET
    )
    scored_df = materialize(decisions.where(is_probability(LIVE_SCORE)))
    report = score_drift(
        scored_df.withColumn("month_start", period_start("decided_at", "month")),
        LIVE_SCORE,
        TARGET,
        DECLINE_THRESHOLD,
        period="month_start",
        baseline=before("decided_at", BASELINE_END),
        groups=(F.col("sex") == MALE, F.col("sex") == FEMALE),
    )
    return report.withColumnRenamed("group_gap", "sex_gap")


@job(
    "month_start date, channel string, n bigint, share double, baseline_share double, share_shift double"
)
def channel_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sales channel's share of the decisions by month, against the baseline period.

    Population drift is visible here immediately, months before outcomes can reveal score degradation.
    """
    decisions = CREDIT_DECISIONS.read(spark, data_dir, "decided_at", "channel")
    month = period_start("decided_at", "month").alias("month_start")
    counts = materialize(
        decisions.groupBy(month, "channel").agg(F.count("*").alias("n"))
    )
    return distribution_drift(
        counts,
        "month_start",
        "channel",
        counts.where(before("month_start", BASELINE_END)),
    )
