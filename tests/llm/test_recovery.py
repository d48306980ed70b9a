"""Results must be identical when Spark recomputes them after executor loss."""

import pytest
from pyspark.sql import functions as F

from lendlens.llm import queries
from lendlens.llm.hard_negatives import mine_hard_negatives
from lendlens.llm.revisits import resolve_revisits
from lendlens.llm.tables import EMBEDDINGS, PAGES
from lendlens.llm.warc import parse_records
from lendlens.runtime import parallel_map
from tests.llm.test_revisits import response, revisit


def hard_negatives(spark, data_dir):
    return mine_hard_negatives(
        EMBEDDINGS.read(spark, data_dir), F.col("vec_id") % 20 == 0
    )


def resolved_revisits(spark, data_dir):
    pages = PAGES.read(spark, data_dir).collect()
    raw_records = [
        (response(f"full {page_id}", url, 0, "ETag: t", body=html.encode()),)
        for page_id, url, html in pages
    ]
    raw_records += [
        (revisit(f"again {page_id}", url, 1, "ETag: t"),) for page_id, url, _ in pages
    ]
    return resolve_revisits(
        parse_records(spark.createDataFrame(raw_records, "record binary"))
    )


REPORTS = [
    resolved_revisits,
    queries.huffman_token_files,
    queries.line_chunk_dedup,
    queries.benchmark_contamination,
    queries.repeated_window_dedup,
    queries.additive_quality_scores,
    queries.host_quality_rules,
    queries.near_duplicate_components,
    queries.sentence_pieces,
    queries.byte_balanced_shards,
    queries.embedding_components,
    queries.embedding_clusters,
    hard_negatives,
]


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as the scheduler does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def rows_of(report):
    return sorted(map(repr, report.collect()))


@pytest.fixture(scope="module")
def before_and_after(spark, sample_dir):
    reports = parallel_map(lambda query: query(spark, sample_dir), REPORTS)
    before = parallel_map(rows_of, reports)
    simulate_executor_loss(spark)
    return dict(zip(REPORTS, zip(before, parallel_map(rows_of, reports))))


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_report_is_unchanged_after_executor_loss(before_and_after, query):
    before, after = before_and_after[query]
    assert before and after == before
