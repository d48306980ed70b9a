"""Streaming inference with saved models."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.dates import to_day
from lendlens.functions.numeric import first_match
from lendlens.jobs import job
from lendlens.operators.core.reshape import union_all
from lendlens.operators.evaluate.multiclass import HUMAN_QUEUE, route
from lendlens.operators.models.logistic import LogisticLearner
from lendlens.operators.text.classify import fit_logistic
from lendlens.operators.text.corpus import Corpus
from lendlens.plans.cards.features import load_card_examples, add_scoring_features
from lendlens.plans.complaints.wording import CATEGORY, complaints, in_training_period
from lendlens.plans.policy import DECLINE_THRESHOLD, ROUTING_THRESHOLD
from lendlens.runtime import materialize
from lendlens.sources.card_feed import parse_feed_records
from lendlens.sources.store import Store
from lendlens.sources.tables import CARD_FEED, COMPLAINTS
from lendlens.streaming.sinks import (
    MAX_FILES_PER_BATCH,
    DeduplicationLedger,
    write_batches,
)

Fitted = TypeVar("Fitted")

ROUTED_SCHEMA = "complaint_id bigint, predicted string, confidence double, route string"


def _load_or_fit_model(store: Store, fit: Callable[[], Fitted]) -> Fitted:
    """Load the saved ``model``, fitting it only on the first run so that scores are stable across restarts."""
    if not store.has("model"):
        store.save_model("model", fit())
    return store.load_model("model")


@job("record_id bigint, account_id bigint, pd double, decision string")
def stream_card_scoring(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Score raw card records and assign decisions as they arrive, using the batch jobs' features and logistic model.

    Records with a missing feature are referred for manual review. Duplicates can arrive arbitrarily late and are
    dropped using the deduplication ``ledger`` for their export date. Appends to ``decisions``.
    """
    store = Store(spark, out)
    model = _load_or_fit_model(
        store, lambda: LogisticLearner().fit(load_card_examples(spark, data_dir))
    )
    scored_df = model.score(
        add_scoring_features(
            parse_feed_records(CARD_FEED.stream(spark, data_dir, files_per_batch))
        )
    )
    decision = first_match(
        {"refer": F.isnull("pd"), "decline": F.col("pd") >= DECLINE_THRESHOLD},
        otherwise="accept",
    )
    export_date = to_day("exported_at").alias("export_date")
    decisions_df = scored_df.select(
        CARD_FEED.key, "account_id", export_date, "pd", decision.alias("decision")
    )
    write_batches(
        decisions_df,
        store,
        lambda batch_df: {"decisions": batch_df},
        ledger=DeduplicationLedger(CARD_FEED.key, "export_date"),
    )
    return store.read_all("decisions", stream_card_scoring.schema)


@job(ROUTED_SCHEMA)
def stream_complaint_routing(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Route incoming complaints received after the training period, using a classifier fitted on that period.

    Confident predictions are appended to ``routed`` and the rest to ``human_queue``. Neither stores complaint text.
    """
    store = Store(spark, out)
    classifier = _load_or_fit_model(
        store,
        lambda: fit_logistic(
            complaints(spark, data_dir).where(in_training_period()), CATEGORY
        ),
    )

    def route_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        classified_df = classifier.classify(Corpus(batch_df, COMPLAINTS.key)).drop(
            "probabilities"
        )
        routes_df = materialize(
            classified_df.withColumn(
                "route", route("predicted", "confidence", ROUTING_THRESHOLD)
            )
        )
        needs_review = F.col("route") == HUMAN_QUEUE
        return {
            "routed": routes_df.where(~needs_review),
            HUMAN_QUEUE: routes_df.where(needs_review),
        }

    write_batches(
        COMPLAINTS.stream(spark, data_dir, files_per_batch).where(
            ~in_training_period()
        ),
        store,
        route_batch,
    )
    return union_all(
        store.read_all(name, ROUTED_SCHEMA) for name in ("routed", HUMAN_QUEUE)
    )
