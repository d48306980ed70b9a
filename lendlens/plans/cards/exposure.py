"""Exposure forecasting for card accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.errors import NotEnoughData
from lendlens.jobs import job
from lendlens.operators.core.moments import Moments
from lendlens.operators.core.reshape import melt, to_column_map
from lendlens.operators.evaluate.losses import regression_errors
from lendlens.operators.models.base import Examples, score_all
from lendlens.operators.models.linear import fit_ridge
from lendlens.operators.models.trees import BoostedRegression, DecisionTree
from lendlens.operators.models.validation import fit_all
from lendlens.plans.cards.features import KEY, load_split_examples, split_train_test
from lendlens.sources.store import Store
from lendlens.sources.tables import BILL_COLUMNS, PAY_STATUS_COLUMNS, PAYMENT_COLUMNS

# Exclude the forecast month to avoid target leakage.
EARLIER_MONTH_COLUMNS = [
    *PAY_STATUS_COLUMNS[1:],
    *BILL_COLUMNS[1:],
    *PAYMENT_COLUMNS[1:],
]
MIN_TRAINING_ROWS = 100


@job(
    "account_id bigint, is_test boolean, exposure double, by_linear double, by_tree double, by_boosted double"
)
def exposure_regression_study(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Forecast each account's latest bill from its credit limit and earlier months.

    Fits a linear model, a decision tree and boosted trees, saves them as ``models``, and writes ``forecasts``
    using the reloaded models. ``test_errors`` compares each with a baseline that predicts the training mean.
    """
    store = Store(spark, out)
    df = load_split_examples(
        spark, data_dir, BILL_COLUMNS[0], *EARLIER_MONTH_COLUMNS
    ).rows.withColumnRenamed(BILL_COLUMNS[0], "exposure")
    features = ["limit_bal", *EARLIER_MONTH_COLUMNS]
    examples = Examples(
        df.select(KEY, "is_test", *features, "exposure"), KEY, features, "exposure"
    ).arranged()
    train_examples, _ = split_train_test(examples)
    moments = Moments.of(train_examples.rows, [*features, "exposure"])
    if moments.n < MIN_TRAINING_ROWS:
        raise NotEnoughData(
            f"A forecast needs {MIN_TRAINING_ROWS} training rows, but there are {moments.n}."
        )

    tree_models = fit_all(
        train_examples,
        {
            "by_tree": DecisionTree(max_depth=4, min_leaf=50),
            "by_boosted": BoostedRegression(),
        },
    )
    store.save_model("models", {"by_linear": fit_ridge(moments), **tree_models})
    models = store.load_model("models")
    forecasts_df = store.write(
        "forecasts", score_all(examples.rows, **models).drop(*features)
    )

    forecast_columns = {
        **to_column_map(list(models)),
        "by_mean": F.lit(float(moments.mean[-1])),
    }
    test_forecasts_df = melt(
        forecasts_df.where("is_test"),
        forecast_columns,
        ["exposure"],
        "model",
        "forecast",
    )
    store.write(
        "test_errors",
        test_forecasts_df.groupBy("model").agg(
            *regression_errors(F.col("exposure"), F.col("forecast"))
        ),
    )
    return forecasts_df
