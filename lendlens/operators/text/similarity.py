"""Approximate TF-IDF cosine similarity search that avoids an all-pairs comparison.

Both searches generate candidate pairs with weighted MinHash (Moulton and Jiang, 2018): each hash samples one
term of a document with probability equal to its squared weight, such that similar documents tend to sample
the same term. A pair may be missed, but every reported cosine is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.randomness import SEED, mix64, uniform
from lendlens.functions.vectors import to_list_array
from lendlens.operators.core.joins import lookup
from lendlens.operators.core.ordering import (
    first_per_group,
    add_running_aggregates,
    top_k_per_group,
)
from lendlens.operators.core.reshape import alias_columns, union_all
from lendlens.operators.core.sampling import sample_rows
from lendlens.operators.text.corpus import Corpus
from lendlens.operators.text.crowds import BODY, partition_hot_buckets
from lendlens.runtime import materialize, run_in_parallel

MATCH_SCHEMA = "id long, match_id long, cosine double"
PAIRS_PER_QUERY = 100
ROUND_GROWTH_FACTOR = 8
# A bucket's candidates are grouped by suffix norm into NORM_BINS bins, each split into tiles of about TILE_ROWS rows.
NORM_BINS = 32
TILE_ROWS = 64
# A prefix term forms a hot bucket if both its candidate count and its query count exceed this.
HOT_BUCKET_ROWS = 128
FLOAT_TOLERANCE = 1e-8


def _build_vectors(corpus: Corpus, is_query: Column) -> DataFrame:
    """Build a sparse TF-IDF vector per non-empty document: ``id``, ``is_query``, hashed ``terms`` and ``weights``.

    Terms are sorted rarest first. A term that occurs only in queries or only in candidates contributes to the
    L2 norm (``length``) but not to any dot product, so it is dropped from the arrays. Documents with identical
    arrays have the same ``shape`` hash and differ only in their norm.
    """
    flagged_corpus = Corpus(
        corpus.rows.withColumn("is_query", is_query),
        corpus.key,
        corpus.text,
        corpus.analyser,
    )
    counts = flagged_corpus.term_counts(["is_query"]).dropna()
    idf = F.log((1 + corpus.rows.count()) / (1 + F.count("*"))) + 1
    vocabulary = counts.groupBy("term").agg(
        *alias_columns(idf=idf, shared=F.max("is_query") & ~F.min("is_query"))
    )

    weight = F.col("n") * F.col("idf")
    entry = F.struct(
        *alias_columns(commonness=-F.col("idf"), term=F.xxhash64("term"), weight=weight)
    )
    entries = F.sort_array(F.collect_list(F.when(F.col("shared"), entry)))
    vector_aggs = alias_columns(
        length=F.sqrt(F.sum(weight * weight)),
        shape=F.xxhash64(entries),
        terms=entries["term"],
        weights=entries["weight"],
    )
    counts_with_idf = lookup(counts, materialize(vocabulary), ["term"], "inner")
    return materialize(
        counts_with_idf.groupBy(F.col(corpus.key).alias("id"), "is_query").agg(
            *vector_aggs
        )
    )


def _prune_dominated_candidates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` candidates with the smallest norm per ``shape``, since the others cannot score higher."""
    return top_k_per_group(
        vectors.where(~F.col("is_query")), ["shape"], ["length", "id"], k
    ).drop("rank")


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy()


def _prefix_terms(min_cosine: float) -> Column:
    """Return a document's rarest terms for prefix filtering, each with its suffix norm (``rest``).

    The suffix norm is the norm of the unit vector from that term onwards. The cosine of two documents is at most
    the product of their suffix norms at the first term they share (Anastasiu and Karypis, 2014). Terms whose
    suffix norm is below ``min_cosine`` are therefore dropped.
    """

    @F.arrow_udf("array<struct<term long, rest double>>")
    def extract_prefix(terms: pa.Array, weights: pa.Array, norms: pa.Array) -> pa.Array:
        row_indices = terms.value_parent_indices().to_numpy()
        squares = (_flat(weights) / norms.to_numpy()[row_indices]) ** 2
        suffix_norms = (
            np.sqrt(
                np.abs(
                    np.bincount(row_indices, squares).cumsum()[row_indices]
                    - squares.cumsum()
                    + squares
                )
            )
            + FLOAT_TOLERANCE
        )
        in_prefix = suffix_norms >= min_cosine
        entries = pa.StructArray.from_arrays(
            [_flat(terms)[in_prefix], suffix_norms[in_prefix]], ["term", "rest"]
        )
        offsets = np.searchsorted(row_indices[in_prefix], np.arange(len(terms) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    return extract_prefix("terms", "weights", "length")


def _add_hot_bucket_partitions(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``parts``, a map from each hot prefix term to the document's partitions from ``partition_hot_buckets``."""
    members = vectors.withColumn("crowd", F.explode("telling.term")).drop("telling")
    smaller_side_count = F.least(
        F.count_if("is_query"), F.count_if(~F.col("is_query"))
    ).alias("n")
    hot_buckets = materialize(
        members.groupBy("crowd")
        .agg(smaller_side_count)
        .where(F.col("n") > HOT_BUCKET_ROWS)
    )
    if hot_buckets.isEmpty():
        return vectors.withColumn("parts", F.lit(None).cast("map<long, array<int>>"))
    partitions = partition_hot_buckets(
        lookup(members, hot_buckets, ["crowd"], "inner"), min_cosine
    )
    partitions_by_term = F.map_from_entries(
        F.collect_list(F.struct("crowd", "parts"))
    ).alias("parts")
    return vectors.join(partitions.groupBy("id").agg(partitions_by_term), "id", "left")


def _minhash_signatures(
    vectors: DataFrame, bands: int, hashes_per_band: int, seed: int
) -> DataFrame:
    """Return one row per document and LSH ``band``, replacing the vector columns with the band's MinHash ``signature``."""
    salts = np.random.default_rng(seed).integers(
        2**64, size=bands * hashes_per_band, dtype=np.uint64
    )

    @F.arrow_udf("array<int>")
    def compute_minhashes(terms: pa.Array, weights: pa.Array) -> pa.Array:
        unique_terms, inverse = np.unique(
            _flat(terms).view(np.uint64), return_inverse=True
        )
        term_ids = (unique_terms & np.uint64(2**32 - 1))[inverse]
        scales = (_flat(weights) ** -2).astype(np.float32)
        row_starts = terms.offsets.to_numpy()[:-1] - terms.offsets[0].as_py()
        hashes = np.empty((len(terms), len(salts)), np.int32)
        for index, salt in enumerate(salts):
            exponentials = -np.log(((mix64(unique_terms ^ salt) >> 12) + 0.5) / 2**52)
            # Positive floats sort like their bit patterns, so a single minimum finds the smallest sample and its term ID.
            packed = (exponentials.astype(np.float32)[inverse] * scales).view(
                np.uint32
            ).astype(np.uint64) << 32 | term_ids
            hashes[:, index] = np.minimum.reduceat(packed, row_starts).astype(np.int32)
        return to_list_array(hashes)

    hashed = vectors.where(F.size("terms") > 0).withColumn(
        "all", compute_minhashes("terms", "weights")
    )
    banded = hashed.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    )
    signature = F.slice("all", F.col("band") * hashes_per_band + 1, hashes_per_band)
    return banded.withColumn("signature", signature).drop(
        "all", "terms", "weights", "length", "shape"
    )


def _find_shared_bands(
    vectors: DataFrame, bands: int, hashes_per_band: int, seed: int
) -> DataFrame:
    """Collect into ``bands`` each document's band hashes that occur in both a query and a candidate."""
    signatures = _minhash_signatures(vectors, bands, hashes_per_band, seed)
    band_hashes = materialize(
        signatures.select(
            "id", "is_query", F.xxhash64("band", "signature").alias("band")
        )
    )
    band_flags = band_hashes.groupBy("band").agg(
        (F.max("is_query") & ~F.min("is_query")).alias("on_both")
    )
    shared_bands = lookup(
        band_hashes,
        materialize(band_flags.where("on_both").select("band")),
        ["band"],
        "inner",
    )
    return shared_bands.groupBy("id", "is_query").agg(
        F.collect_list("band").alias("bands")
    )


def _pair_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the cosine similarity of the two vectors in each row."""
    for batch in batches:
        row_indices = [
            batch[name].value_parent_indices().to_numpy()
            for name in ("terms", "match_terms")
        ]
        keys = [
            _flat(batch[name]).view(np.uint64) ^ mix64(indices.astype(np.uint64))
            for name, indices in zip(("terms", "match_terms"), row_indices)
        ]
        _, left, right = np.intersect1d(*keys, assume_unique=True, return_indices=True)
        products = _flat(batch["weights"])[left] * _flat(batch["match_weights"])[right]
        norm_products = batch["length"].to_numpy() * batch["match_length"].to_numpy()
        cosines = (
            np.bincount(row_indices[0][left], products, len(batch)) / norm_products
        )
        yield pa.record_batch(
            {"id": batch["id"], "match_id": batch["match_id"], "cosine": cosines}
        )


def _assign_tiles(
    entries: DataFrame, min_cosine: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split each bucket's candidates into small random tiles, and join each query to the bins that could hold a match.

    Candidates with a similar suffix norm (``rest``) share a bin (``shelf``), so a query can prune a whole bin of near
    misses before any pair is generated. Returns the queries with the size of each bin (``offered``), and the candidates.
    """
    norm_bin = F.floor(
        NORM_BINS
        * (1 - F.least("rest", F.lit(1.0)))
        / (1 + FLOAT_TOLERANCE - min_cosine)
    )
    binned_candidates = entries.where(~F.col("is_query")).withColumn("shelf", norm_bin)
    bin_aggs = alias_columns(
        best=F.max("rest"), offered=F.count("*"), tiles=F.ceil(F.count("*") / TILE_ROWS)
    )
    bin_stats = materialize(binned_candidates.groupBy("bucket", "shelf").agg(*bin_aggs))

    multi_tile_bins = bin_stats.where("tiles > 1").select("bucket", "shelf", "tiles")
    draw = uniform("id", "wave", seed)
    tile = F.floor(draw * F.coalesce("tiles", F.lit(1)))
    candidates = lookup(binned_candidates, multi_tile_bins, ["bucket", "shelf"]).select(
        "bucket",
        "shelf",
        *alias_columns(
            draw=draw, tile=tile, match_id=F.col("id"), match_rest=F.col("rest")
        ),
    )
    queries = lookup(entries.where("is_query"), bin_stats, ["bucket"], "inner")
    return materialize(
        queries.where(F.col("rest") * F.col("best") >= min_cosine)
    ), materialize(candidates)


def _generate_candidate_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    min_cosine: float,
    low: float,
    high: float,
) -> DataFrame:
    """Return the distinct pairs whose upper bound reaches ``min_cosine``, for candidates with ``low <= draw < high``."""
    first_tile = F.floor(low * F.col("tiles"))
    last_tile = F.ceil(high * F.col("tiles")) - 1
    query_tiles = queries.withColumn(
        "tile", F.explode(F.sequence(first_tile, last_tile))
    )
    round_candidates = candidates.where((F.col("draw") >= low) & (F.col("draw") < high))
    pairs = lookup(query_tiles, round_candidates, ["bucket", "shelf", "tile"], "inner")
    return (
        pairs.where(F.col("rest") * F.col("match_rest") >= min_cosine)
        .select("id", "match_id")
        .distinct()
    )


def find_near_duplicates(
    corpus: Corpus,
    is_query: Column,
    min_cosine: float = 0.9,
    bands: int = 32,
    hashes_per_band: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Return a ``match_id`` and ``cosine`` for each query document that has a near duplicate among the candidates.

    Two documents share a bucket if they agree on a whole LSH band and on one of their prefix (rarest) terms.
    Exact duplicates are always found. With the default bands, recall is about 99% for pairs with a cosine of 0.9.

    One match per query is enough, so large buckets are searched in rounds that cover a growing fraction of the
    candidates, and eventually all of them. A query with many matches exits after an early, small round, and a
    query that is dissimilar to an entire hot bucket is pruned from it before any pair is generated.
    """
    vectors = _build_vectors(corpus, is_query)
    search_vectors = vectors.where("is_query").unionByName(
        _prune_dominated_candidates(vectors, 1)
    )
    with_prefix = materialize(
        search_vectors.withColumn("telling", _prefix_terms(min_cosine))
    ).where(F.size("telling") > 0)
    # Most bands have no collision, so drop them before exploding the prefix terms multiplies the row count.
    shared_bands = _find_shared_bands(with_prefix, bands, hashes_per_band, seed)
    banded = _add_hot_bucket_partitions(with_prefix, min_cosine).join(
        shared_bands, ["id", "is_query"]
    )
    bucket_keys = banded.withColumn("band", F.explode("bands")).select(
        "*", F.inline("telling")
    )
    bucket_keys = bucket_keys.withColumn(
        "part", F.explode(F.coalesce(F.col("parts")[F.col("term")], F.lit([BODY])))
    )
    entries = bucket_keys.select(
        "id", "is_query", "rest", F.xxhash64("term", "part", "band").alias("bucket")
    )
    unmatched_queries, candidates = _assign_tiles(
        materialize(entries), min_cosine, seed
    )

    avg_bin_size = unmatched_queries.agg(F.avg("offered")).first()[0] or 0.0
    n_early_rounds = math.ceil(
        math.log(max(avg_bin_size * bands / PAIRS_PER_QUERY, 1.0), ROUND_GROWTH_FACTOR)
    )

    left = vectors.select("id", "length", "terms", "weights")
    right = left.toDF(*(f"match_{column}" for column in left.columns))
    searched_fraction, round_matches = 0.0, []
    for fraction in (
        ROUND_GROWTH_FACTOR**-rounds_left
        for rounds_left in range(n_early_rounds, -1, -1)
    ):
        candidate_pairs = _generate_candidate_pairs(
            unmatched_queries, candidates, min_cosine, searched_fraction, fraction
        )
        vector_pairs = lookup(
            candidate_pairs.join(left, "id"), right, ["match_id"], "inner"
        )
        matches = vector_pairs.mapInArrow(_pair_cosines, MATCH_SCHEMA).where(
            F.col("cosine") >= min_cosine
        )
        round_matches.append(
            materialize(
                first_per_group(matches, ["id"], [F.desc("cosine"), "match_id"])
            )
        )
        unmatched_queries = unmatched_queries.join(round_matches[-1], "id", "left_anti")
        searched_fraction = fraction
    return union_all(round_matches).withColumnRenamed("id", corpus.key)


def _top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query in a block, using an in-memory inverted index."""
    is_query = block["is_query"].to_numpy()
    queries, candidates = (
        block.filter(mask).sort_by("id").combine_chunks()
        for mask in (is_query, ~is_query)
    )
    terms = candidates["terms"].chunk(0)
    order = np.argsort(_flat(terms), kind="stable")
    sorted_terms = _flat(terms)[order]
    candidate_rows = terms.value_parent_indices().to_numpy()[order]
    weights = (
        _flat(candidates["weights"].chunk(0))[order]
        / candidates["length"].to_numpy()[candidate_rows]
    )

    matches, cosines = [], []
    for query_terms, query_weights, norm in zip(
        queries["terms"], queries["weights"], queries["length"].to_numpy()
    ):
        starts, ends = (
            np.searchsorted(sorted_terms, query_terms.values.to_numpy(), side)
            for side in ("left", "right")
        )
        counts = ends - starts
        postings = np.arange(counts.sum()) + np.repeat(ends - counts.cumsum(), counts)
        products = weights[postings] * np.repeat(
            query_weights.values.to_numpy() / norm, counts
        )
        scores = np.bincount(
            candidate_rows[postings], products, len(candidates)
        ).astype(float)
        matches.append(np.argpartition(-scores, min(k, len(scores)) - 1)[:k])
        cosines.append(scores[matches[-1]])
    ids = np.repeat(queries["id"].to_numpy(), min(k, len(candidates)))
    match_ids = candidates["id"].to_numpy()[np.concatenate(matches)]
    return pa.table(
        {"id": ids, "match_id": match_ids, "cosine": np.concatenate(cosines)}
    )


def _search_blocks(
    vectors: DataFrame, k: int, orders: int, block_rows: int, seed: int
) -> DataFrame:
    """Return each query's top ``k`` matches within its block of candidates, for each of the ``orders`` sort orders."""
    n_candidates = vectors.where(~F.col("is_query")).count()
    # A document that shares no term with the other side has no signature, but must still take part in matching.
    unhashed = vectors.where(F.size("terms") == 0).withColumn(
        "band", F.explode(F.lit(list(range(orders))))
    )
    entries = _minhash_signatures(vectors, orders, 8, seed).unionByName(
        unhashed.select("id", "is_query", "band"), allowMissingColumns=True
    )
    flagged = entries.withColumns(
        {
            "asks": F.col("is_query").cast("int"),
            "offers": (~F.col("is_query")).cast("int"),
        }
    )
    ranked = add_running_aggregates(
        flagged,
        ["signature", "id"],
        ["band"],
        asked=("sum", "asks"),
        offered=("sum", "offers"),
    )

    # The last block takes the remainder. A block with very many queries is split into several batches (``turn``).
    last_block = max(n_candidates // block_rows - 1, 0)
    block = F.least(
        F.floor(F.greatest(F.col("offered") - 1, F.lit(0)) / block_rows),
        F.lit(last_block),
    )
    query_batch = F.floor(F.col("asked") / (4 * block_rows))
    ranked = materialize(
        ranked.select(
            "id", "is_query", "band", *alias_columns(block=block, turn=query_batch)
        )
    )
    queries = ranked.where(F.col("is_query") & F.lit(n_candidates > 0))
    batch_keys = queries.select("band", "block", "turn").distinct()
    members = queries.unionByName(
        ranked.where(~F.col("is_query"))
        .drop("turn")
        .join(batch_keys, ["band", "block"])
    )

    blocks = members.join(vectors.drop("is_query"), "id").groupBy(
        "band", "block", "turn"
    )
    return blocks.applyInArrow(lambda table: _top_k_in_block(table, k), MATCH_SCHEMA)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("id", "match_id").agg(
        F.max("cosine").alias("cosine")
    )
    return top_k_per_group(
        deduplicated, ["id"], [F.desc("cosine"), "match_id"], k, "match_rank"
    )


def _exact_top_k_totals(
    vectors: DataFrame, k: int, sample_size: int, seed: int
) -> dict[int, float]:
    """Return the sum of the exact top ``k`` cosines for each query in a random sample, using brute-force search."""
    sampled_queries = sample_rows(
        vectors.where(F.col("is_query") & (F.size("terms") > 0)),
        "id",
        sample_size,
        seed,
    ).toArrow()
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(sampled_queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(broadcast_queries.value):
                block = pa.concat_tables(
                    [broadcast_queries.value.cast(batch.schema), pa.table(batch)]
                )
                yield from _top_k_in_block(block, k).to_batches()

    matches = vectors.where(~F.col("is_query")).mapInArrow(
        search_partition, MATCH_SCHEMA
    )
    return dict(
        top_k_per_group(matches, ["id"], [F.desc("cosine")], k)
        .groupBy("id")
        .sum("cosine")
        .collect()
    )


def _quality_lower_bound(matches: DataFrame, exact_totals: dict[int, float]) -> float:
    """Return the ratio of approximate to exact summed cosines for the sampled queries, minus three standard errors."""
    approx_totals = dict(
        matches.where(F.col("id").isin(*exact_totals))
        .groupBy("id")
        .sum("cosine")
        .collect()
    )
    approx = np.array([approx_totals.get(query_id, 0.0) for query_id in exact_totals])
    exact = np.array(list(exact_totals.values()))
    if not exact.sum():
        return 1.0
    ratio = approx.sum() / exact.sum()
    return ratio - 3 * np.linalg.norm(approx - ratio * exact) / exact.sum()


def find_most_similar(
    corpus: Corpus,
    is_query: Column,
    k: int,
    min_quality: float = 0.9,
    orders: int = 12,
    block_rows: int = 512,
    sample_size: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per non-empty query document: ``match_rank``, ``match_id``, ``cosine``.

    The documents are sorted by MinHash signature in several independent ``orders`` (an LSH forest), and in
    each one a query is compared with the block of candidates around it. Blocks are assigned by rank, which
    avoids skew however the documents cluster.

    The summed cosine must reach ``min_quality`` times that of an exact search. To check this, ``sample_size``
    random queries are compared with all candidates. While they miss the target, the search is repeated with new
    sort orders and twice the block size. In the worst case this ends with a single block, which is exact.
    """
    vectors = _build_vectors(corpus, is_query)
    search_vectors = materialize(
        vectors.where("is_query").unionByName(_prune_dominated_candidates(vectors, k))
    )
    exact_totals, top_matches = run_in_parallel(
        lambda: _exact_top_k_totals(search_vectors, k, sample_size, seed),
        lambda: materialize(
            _top_k_matches(
                _search_blocks(search_vectors, k, orders, block_rows, seed), k
            )
        ),
    )
    while (
        _quality_lower_bound(top_matches, exact_totals) < min_quality - FLOAT_TOLERANCE
    ):
        block_rows, seed = 2 * block_rows, seed + 1
        new_matches = _search_blocks(search_vectors, k, orders, block_rows, seed)
        top_matches = materialize(
            _top_k_matches(top_matches.drop("match_rank").unionByName(new_matches), k)
        )
    return top_matches.select(
        F.col("id").alias(corpus.key), "match_rank", "match_id", "cosine"
    )
