"""Reconstruct full responses for the WARC revisit records that a crawler writes on "304 Not Modified"."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.staging import checkpoint_and_clean_shuffle
from lendlens.llm.warc import canonical_url, header
from lendlens.operators.core.joins import salted_join
from lendlens.operators.core.ordering import add_running_aggregates

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 response may update (RFC 9110, 15.4.5). All others describe the stored payload
# or are specific to one connection.
REFRESHABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def _compare_validators(revisit: Column, original: Column) -> Column:
    """Compare the strongest validator present in both records: payload digest, then ETag, then Last-Modified.

    A weak ETag in the revisit also matches a strong ETag with the same value, but not vice versa (RFC 9111, 4.3.4).
    """
    new_digest, old_digest = (
        F.lower(record["payload_digest"]) for record in (revisit, original)
    )
    new_etag, old_etag = (
        header(record["headers"], "etag") for record in (revisit, original)
    )
    new_date, old_date = (
        header(record["headers"], "last-modified") for record in (revisit, original)
    )
    same_algorithm = F.substring_index(new_digest, ":", 1) == F.substring_index(
        old_digest, ":", 1
    )
    is_match = F.coalesce(
        F.when(same_algorithm, new_digest == old_digest),
        (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag)),
        new_date == old_date,
    )
    return (
        F.when(original.isNull(), "no_original")
        .when(is_match.isNull(), "no_validator")
        .when(is_match, "resolved")
        .otherwise("validator_mismatch")
    )


def _merge_headers(stored: Column, fresh: Column) -> Column:
    """Return the stored headers, with each refreshable header replaced by all fresh headers of the same name."""
    connection = F.array_join(
        F.filter(fresh, lambda field: field["name"] == "connection")["value"], ","
    )
    hop_by_hop = F.split(F.lower(connection), r"\s*,\s*")
    updates = F.filter(
        fresh,
        lambda field: field["name"].isin(*REFRESHABLE_HEADERS)
        & ~F.array_contains(hop_by_hop, field["name"]),
    )
    return F.concat(
        F.filter(
            stored, lambda field: ~F.array_contains(updates["name"], field["name"])
        ),
        updates,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit against the latest preceding full response for its canonical URL.

    ``records`` is the output of ``parse_records``; other columns are ignored. A full response has status 200 and is
    not truncated. Returns one row per revisit with ``record_id``, ``target_uri``, ``canonical_url``, ``warc_date``,
    the matched response's ``original_record_id`` and ``original_date``, and an ``outcome``:

    ``resolved``            the validators match; ``headers`` are merged and ``payload`` comes from the original
    ``validator_mismatch``  the validators differ, so the version the server referred to was never captured
    ``no_validator``        the two records have no validator in common
    ``no_original``         there is no preceding full response, or the revisit has no usable URL or date

    Only resolved revisits have headers and a payload. Responses and revisits are combined, without their
    payloads, into one range-partitioned timeline, which tolerates any amount of skew by URL. Payloads are
    shuffled once, by a salted join that spreads a frequently revisited payload across many tasks.

    A response with the same timestamp as the revisit does not precede it. Ties between responses are broken by
    the greatest record id. Duplicate responses count once, and duplicate revisits each produce a row. Empty input
    returns no rows. Payloads may be empty or very large and are never truncated.
    """
    warc_type = F.col("warc_type")
    status = F.col("status")
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & ~F.col("truncated").eqNullSafe(True)
        & F.isnotnull("payload")
    )
    is_revisit = (warc_type == "revisit") & F.coalesce(
        F.col("profile").contains(NOT_MODIFIED_PROFILE), status == 304
    )
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    headers = F.coalesce("headers", F.array()).alias("headers")
    record = F.struct(
        "warc_date", "record_id", content_hash, "payload_digest", headers, "target_uri"
    )

    events = records.select(
        is_full.alias("is_full"), is_revisit.alias("is_revisit"), record.alias("record")
    )
    events = checkpoint_and_clean_shuffle(
        events.withColumn("url", canonical_url(F.col("record.target_uri")))
    )
    is_usable_response = (
        F.col("is_full") & F.isnotnull("url") & F.isnotnull("record.warc_date")
    )
    timeline = events.where(is_usable_response | F.col("is_revisit")).select(
        "url",
        "record.warc_date",
        "is_full",
        F.xxhash64("record").alias("tie"),
        F.when(F.col("is_revisit"), F.col("record")).alias("revisit"),
        F.when(F.col("is_full"), F.col("record")).alias("response"),
    )
    with_original = add_running_aggregates(
        timeline, ["warc_date", "is_full", "tie"], ["url"], original=("max", "response")
    )

    outcome = _compare_validators(F.col("revisit"), F.col("original"))
    is_resolved = F.col("outcome") == "resolved"
    revisits = with_original.where(F.isnotnull("revisit")).withColumn(
        "outcome", outcome
    )
    revisits = revisits.select(
        "revisit.record_id",
        "revisit.target_uri",
        F.col("url").alias("canonical_url"),
        "warc_date",
        F.col("original.record_id").alias("original_record_id"),
        F.col("original.warc_date").alias("original_date"),
        "outcome",
        F.when(
            is_resolved,
            _merge_headers(F.col("original.headers"), F.col("revisit.headers")),
        ).alias("headers"),
        F.when(is_resolved, F.col("original.content")).alias("content"),
    )
    payloads = records.where(is_full).select(content_hash, "payload")
    return salted_join(
        checkpoint_and_clean_shuffle(revisits), payloads, ["content"], one_per_key=True
    ).drop("content")
