"""Complaint text analysis: PII redaction, vocabularies, topic modelling and similarity search."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.dates import before, period_start
from lendlens.jobs import job
from lendlens.operators.core.ordering import add_row_number
from lendlens.operators.core.reshape import alias_columns, crosstab
from lendlens.operators.evaluate.multiclass import class_names
from lendlens.operators.text.corpus import (
    Corpus,
    Words,
    mask_numbers,
    unknown_terms_by_period,
)
from lendlens.operators.text.similarity import find_most_similar, find_near_duplicates
from lendlens.operators.text.topics import (
    cluster_documents,
    truncated_svd,
    latent_scores,
)
from lendlens.plans.policy import TRAINING_END
from lendlens.runtime import materialize
from lendlens.sources.store import Store
from lendlens.sources.tables import COMPLAINTS

KEY = COMPLAINTS.key
CATEGORY = "category"
# Minimum digit count for a number to be treated as an account or phone number.
SENSITIVE_DIGITS = {"account": 16, "phone": 9}
# Cutoff date of the reference vocabulary used to measure drift.
VOCABULARY_END = "2025-01-01"
NUM_CLUSTERS = 5
NUM_TOPICS = 10


def complaints(spark: SparkSession, data_dir: str) -> Corpus:
    """Load all complaints as a corpus tokenised into unigrams."""
    return Corpus(COMPLAINTS.read(spark, data_dir), KEY)


def in_training_period() -> Column:
    """Return whether a complaint was received before the training cutoff."""
    return before("received_at", TRAINING_END)


@job("complaint_id bigint, redacted string, n_accounts int, n_phones int")
def redact_complaints(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replace account numbers (16 or more digits) and phone numbers (9 to 15 digits) with placeholders.

    All other text is unchanged. Writes ``masked_corpus``; the raw text is never stored or logged.
    """
    masked_df = mask_numbers(
        COMPLAINTS.read(spark, data_dir, "text"), "text", SENSITIVE_DIGITS
    )
    return Store(spark, out).write(
        "masked_corpus", masked_df.withColumnRenamed("text", "redacted")
    )


@job(
    "term string, n_occurrences bigint, n_docs bigint, idf double, frequency_rank bigint"
)
def complaint_vocabulary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """List every term with its counts, frequency rank and inverse document frequency.

    Writes ``matrix_shape``, the size and density of the document-term matrix.
    """
    corpus = complaints(spark, data_dir)
    vocabulary_df = corpus.vocabulary()
    n_documents = F.lit(corpus.rows.count()).cast("long")
    n_nonzero = F.coalesce(F.sum("n_docs"), F.lit(0))
    density = F.try_divide(n_nonzero, n_documents.cast("double") * F.count("*"))
    shape_df = vocabulary_df.agg(
        *alias_columns(
            n_documents=n_documents,
            n_terms=F.count("*"),
            n_filled=n_nonzero,
            density=density,
        )
    )
    Store(spark, out).write("matrix_shape", shape_df)
    return add_row_number(
        vocabulary_df, [-F.col("n_occurrences"), "term"], rank="frequency_rank"
    )


@job("complaint_id bigint, term string, n bigint, weight double")
def tfidf_matrix(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights over the unigrams and bigrams that occur in at least three complaints.

    Writes the ``vocabulary`` with its IDF values so that new complaints can be weighted consistently.
    """
    corpus = complaints(spark, data_dir).analysed_by(Words(sizes=(1, 2)))
    vocabulary_df = Store(spark, out).write("vocabulary", corpus.vocabulary(min_docs=3))
    return corpus.tfidf(vocabulary_df.select("term", "idf"))


@job(
    "month_start date, n_docs bigint, n_tokens bigint, n_unknown bigint, unknown_share double, n_new_terms bigint, "
    "top_unknown string"
)
def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly out-of-vocabulary rate and most frequent unknown term for a model trained before 2025."""
    period_columns = {
        "month_start": period_start("received_at", "month"),
        "trained_on": before("received_at", VOCABULARY_END),
    }
    corpus = Corpus(COMPLAINTS.read(spark, data_dir).withColumns(period_columns), KEY)
    return unknown_terms_by_period(corpus, "month_start", "trained_on")


@job("complaint_id bigint, match_id bigint, cosine double")
def near_duplicate_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints after the training period with a cosine similarity of at least 0.9 to a training complaint.

    These near-duplicates leak training data into the test set and inflate test metrics.
    """
    return find_near_duplicates(complaints(spark, data_dir), ~in_training_period())


@job("complaint_id bigint, match_rank int, match_id bigint, cosine double")
def similar_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three highly similar labelled complaints for each unlabelled one, as precedents for its handler."""
    return find_most_similar(complaints(spark, data_dir), F.isnull(CATEGORY), k=3)


@job("complaint_id bigint, cluster_id int, category string")
def complaint_clusters(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Group complaints into five clusters using only their text.

    Writes ``clusters_by_category``, a crosstab showing how well the clusters match the staff-assigned categories.
    """
    corpus = complaints(spark, data_dir)
    clustered_df = materialize(
        cluster_documents(corpus, NUM_CLUSTERS).join(
            corpus.rows.select(KEY, CATEGORY), KEY
        )
    )
    crosstab_df = crosstab(
        clustered_df,
        "cluster_id",
        CATEGORY,
        range(NUM_CLUSTERS),
        class_names(clustered_df, CATEGORY),
    )
    Store(spark, out).write("clusters_by_category", crosstab_df)
    return clustered_df


@job("complaint_id bigint, topic int, singular_value double, score double")
def latent_topics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Project each complaint onto the top ten latent topics from a truncated SVD. Writes their ``term_loadings``."""
    corpus = complaints(spark, data_dir)
    singular_values, vocabulary_df = truncated_svd(corpus, NUM_TOPICS)
    loadings_df = vocabulary_df.select(
        "term", F.posexplode("loadings").alias("topic", "loading")
    )
    Store(spark, out).write(
        "term_loadings", loadings_df.withColumn("topic", F.col("topic") + 1)
    )
    return latent_scores(corpus, singular_values, vocabulary_df)
