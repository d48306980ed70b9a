"""Monthly behavioural scoring of existing borrowers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.dates import month_index
from lendlens.jobs import job
from lendlens.operators.core.joins import lookup
from lendlens.operators.core.ordering import first_per_group
from lendlens.operators.core.reshape import alias_columns
from lendlens.operators.evaluate.ranking import auc_by
from lendlens.operators.explore.checks import build_check_report, count_duplicates
from lendlens.operators.models.base import (
    Examples,
    NullFallbackLearner,
    PreprocessedLearner,
)
from lendlens.operators.models.logistic import LogisticLearner
from lendlens.operators.models.study import FillAndEncode
from lendlens.plans.customers.history import (
    CUSTOMER_KEY,
    HORIZON_MONTHS,
    behavioural_default_labels,
    assign_customer_split,
)
from lendlens.runtime import materialize
from lendlens.sources.store import Store
from lendlens.sources.tables import CUSTOMER_MONTHS

HISTORY_MONTHS = 6
LABEL = "defaults_next_year"
SNAPSHOT_FEATURES = ["balance", "payment", "days_past_due"]
FEATURES = [*SNAPSHOT_FEATURES, "months_late", "max_days_past_due", "mean_balance"]


def build_behavioural_features(snapshots_df: DataFrame) -> DataFrame:
    """Build point-in-time ``FEATURES`` for each customer-month from a six-month lookback, as of its first load.

    Each snapshot matches at most six customer-months, so the join stays linear however often a month is restated.
    """
    as_of_df = snapshots_df.groupBy(
        CUSTOMER_KEY, F.col("month_start").alias("scored")
    ).agg(F.min("known_at").alias("as_of"))
    offsets_df = materialize(as_of_df).withColumn(
        "back", F.explode(F.lit(list(range(HISTORY_MONTHS))))
    )
    lookback_df = offsets_df.withColumn(
        "month_start", F.add_months("scored", -F.col("back"))
    )
    point_in_time_df = lookup(
        snapshots_df, lookback_df, [CUSTOMER_KEY, "month_start"], "inner"
    ).where(F.col("known_at") <= F.col("as_of"))
    history_df = first_per_group(
        point_in_time_df,
        [CUSTOMER_KEY, "scored", "back"],
        [F.desc("known_at"), F.desc("snapshot_id")],
    )
    feature_aggs = alias_columns(
        **{
            column: F.max(F.when(F.col("back") == 0, F.col(column)))
            for column in SNAPSHOT_FEATURES
        },
        months_late=F.count_if(F.col("days_past_due") > 0),
        max_days_past_due=F.max("days_past_due"),
        mean_balance=F.avg("balance"),
    )
    return history_df.groupBy(CUSTOMER_KEY, F.col("scored").alias("month_start")).agg(
        *feature_aggs
    )


@job(
    "customer_id bigint, month_start date, side string, balance double, payment double, days_past_due int, "
    "months_late int, max_days_past_due int, mean_balance double, defaults_next_year int, pd double"
)
def behavioural_scoring_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict the 12-month probability of default for each customer-month from point-in-time features.

    The logistic model is trained and tested on disjoint sets of customers, using only months with a complete
    outcome window. ``pd`` is null unless the training data has both classes. Writes ``scores``, ``split_checks``
    and ``test_auc``, and saves the preprocessing and model together as ``model``.
    """
    store = Store(spark, out)
    labels_df = behavioural_default_labels(spark, data_dir)
    df = build_behavioural_features(CUSTOMER_MONTHS.delivered(spark, data_dir)).join(
        labels_df, [CUSTOMER_KEY, "month_start"]
    )
    df = materialize(df.withColumn("side", assign_customer_split()))
    month = month_index("month_start")
    is_label_mature = month + HORIZON_MONTHS <= F.lit(df.agg(F.max(month)).first()[0])
    is_test = F.col("side") == "test"

    train = Examples(
        df.where(is_label_mature & ~is_test), "snapshot_id", FEATURES, LABEL
    )
    model = NullFallbackLearner(
        PreprocessedLearner(FillAndEncode(), LogisticLearner())
    ).fit(train)
    store.save_model("model", model)
    scores_df = store.write("scores", model.score(df))
    split_overlap_count = count_duplicates(
        scores_df.select(CUSTOMER_KEY, "side").distinct(), [CUSTOMER_KEY]
    )
    store.write_all(
        split_checks=build_check_report(
            spark, {"customers_on_both_sides": split_overlap_count}
        ),
        test_auc=auc_by(scores_df.where(is_label_mature & is_test), "pd", LABEL),
    )
    return scores_df
