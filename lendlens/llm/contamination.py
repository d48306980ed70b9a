"""Detect benchmark items that have leaked into documents, either verbatim or with their parts reordered.

A seed is an n-gram of ``min_match`` tokens, and every tile consists of seeds shared by the document and the item. Each
document is therefore reduced to an excerpt: the tokens covered by seeds that pass a bitmap filter of benchmark seeds.
A join on seeds finds the candidate items, and greedy string tiling then measures the coverage of each one.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
)
from lendlens.llm.columns import document_key, select_id_and_text, unpack_struct
from lendlens.llm.staging import checkpoint_and_clean_shuffle
from lendlens.llm.tiling import find_greedy_tiles
from lendlens.llm.words import WordSequences
from lendlens.operators.core.joins import lookup

Batches = Iterator[pa.RecordBatch]

KEY_FIELD = "key struct<unnamed boolean, doc_id long, tie long>"
ITEMS_SCHEMA = "item_id long, tokens array<string>, seeds array<long>"
EXCERPTS_SCHEMA = (
    f"{KEY_FIELD}, tokens array<string>, positions array<long>, seeds array<long>"
)
TILED_SCHEMA = f"{KEY_FIELD}, item_id long, n_tokens long, tiles array<struct<item_start long, doc_start long, length long>>"
TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_start", "doc_start", "length")])
)
# A seed that occurs in more items than this is treated as boilerplate, such as a standard question prefix.
COMMON_SEED_ITEM_THRESHOLD = 8


def _tokens(texts: pa.Array) -> WordSequences:
    """Tokenise texts into lowercase runs of letters and digits."""
    words = WordSequences.of(texts)
    word_tokens = WordSequences.of(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
    positions, offsets = words.expanded(
        to_list_array(word_tokens.ids, word_tokens.offsets)
    )
    return WordSequences(word_tokens.vocabulary, word_tokens.ids[positions], offsets)


def _extract_item_seeds(batches: Batches, min_match: int) -> Batches:
    for batch in slice_text_batches(batches):
        tokens = _tokens(batch["text"])
        starts, offsets = tokens.windows(min_match)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "tokens": to_list_array(
                    tokens.vocabulary.take(tokens.ids), tokens.offsets
                ),
                "seeds": to_list_array(
                    tokens.window_hashes(starts, min_match)[0].view(np.int64), offsets
                ),
            }
        )


def _build_seed_filter(seeds: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a bitmap of the ``seed`` values. Its size is fixed, so a huge benchmark only adds false positives."""
    slots = seeds.select(F.pmod("seed", F.lit(2**filter_bits)).alias("slot"))
    word_masks = slots.groupBy(F.shiftright("slot", 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))"))
    )
    word_indices, bits = (column.to_numpy() for column in word_masks.toArrow().columns)
    bitmap = np.zeros(2**filter_bits // 64, np.int64)
    bitmap[word_indices] = bits
    return bitmap


def _extract_excerpts(
    batches: Batches, seed_filter: Broadcast, min_match: int
) -> Batches:
    for batch in slice_text_batches(batches):
        tokens = _tokens(batch["text"])
        starts, offsets = tokens.windows(min_match)
        seeds = tokens.window_hashes(starts, min_match)[0].view(np.int64)
        slots = seeds & (64 * len(seed_filter.value) - 1)
        passes_filter = (seed_filter.value[slots >> 6] >> (slots & 63) & 1).astype(bool)

        is_covered = np.zeros(len(tokens.ids), bool)
        for step in range(min_match):
            is_covered[starts[passes_filter] + step] = True
        positions = np.flatnonzero(is_covered)
        excerpt_offsets = np.searchsorted(positions, tokens.offsets)
        excerpts = pa.record_batch(
            {
                "key": batch["key"],
                "tokens": to_list_array(
                    tokens.vocabulary.take(tokens.ids[positions]), excerpt_offsets
                ),
                "positions": to_list_array(
                    positions - tokens.offsets[offsets_to_row_indices(excerpt_offsets)],
                    excerpt_offsets,
                ),
                "seeds": to_list_array(
                    seeds[passes_filter], sizes_to_offsets(passes_filter)[offsets]
                ),
            }
        )
        yield excerpts.filter(np.diff(excerpt_offsets) > 0)


def _count_new_tokens(start: str, within: list[str], min_match: int) -> Column:
    """Count the tokens covered by a seed but not by the previous seed in its window partition."""
    return F.least(
        F.col(start) - F.lag(start).over(Window.partitionBy(within).orderBy(start)),
        F.lit(min_match),
    )


def _build_templates(common_seeds: DataFrame, min_match: int) -> DataFrame:
    """Compute each item's boilerplate template from its common seeds.

    ``stock`` counts the tokens that these seeds cover, and ``wording`` lists each seed's ``place`` among those tokens.
    Items that fill the gaps of the same boilerplate with different words have the same ``template`` hash.
    """
    cumulative_tokens = F.sum("new").over(Window.partitionBy("item").orderBy("start"))
    positioned_seeds = common_seeds.withColumn(
        "new", _count_new_tokens("start", ["item"], min_match)
    ).withColumn("place", cumulative_tokens)
    seed_sequence = F.sort_array(F.collect_list(F.struct("place", "seed"))).alias(
        "wording"
    )
    items = positioned_seeds.groupBy("item", "needed").agg(
        F.max("place").alias("stock"), seed_sequence
    )
    return checkpoint_and_clean_shuffle(
        items.withColumn("template", F.unhex(F.sha2(F.to_json("wording"), 256)))
    )


def _find_template_pairs(
    doc_seeds: DataFrame, templates: DataFrame, min_match: int
) -> DataFrame:
    """Find pairs that reach the threshold on common seeds alone. Documents are joined to templates, then to items."""
    templates = templates.where("stock >= needed")
    distinct_templates = templates.groupBy("template", "wording").agg(
        F.min("needed").alias("needed")
    )
    seeds = checkpoint_and_clean_shuffle(
        distinct_templates.select("template", "needed", F.inline("wording"))
    )
    if seeds.isEmpty():
        return doc_seeds.select("key", F.col("seed").alias("item")).limit(0)

    # Prune documents with too little boilerplate before the join, so a seed in many templates does not fan them out.
    counts_by_seed = seeds.groupBy("seed", "template", "needed").count().groupBy("seed")
    seed_bounds = checkpoint_and_clean_shuffle(
        counts_by_seed.agg(
            F.min("needed").alias("least"), (min_match * F.max("count")).alias("reach")
        )
    )
    doc_bounds = lookup(doc_seeds, seed_bounds, ["seed"], "inner").withColumn(
        "reach", F.sum("reach").over(Window.partitionBy("key"))
    )
    matches = lookup(
        doc_bounds.where("reach >= least").select("key", "seed"),
        seeds,
        ["seed"],
        "inner",
    )
    new_token_counts = matches.withColumn(
        "new", _count_new_tokens("place", ["key", "template"], min_match)
    )
    covered = (
        new_token_counts.groupBy("key", "template", "needed")
        .agg(F.sum("new").alias("covered"))
        .where("covered >= needed")
    )
    pairs = lookup(
        covered.drop("needed"),
        templates.select("template", "item", "needed"),
        ["template"],
        "inner",
    )
    return pairs.where("covered >= needed").select("key", "item")


def find_candidate_pairs(
    doc_seeds: DataFrame, seeds: DataFrame, min_match: int, percent: int
) -> DataFrame:
    """Return the ``(key, item)`` pairs that share enough seeds for tiles to cover ``percent`` of the item.

    ``doc_seeds`` has ``(key, seed)`` rows for documents, and ``seeds`` has ``(item, n_tokens, start, seed)`` rows for
    items. Common seeds are never joined directly to items, so a phrase in many documents and many items does not cause
    a join explosion. Either a pair shares a rare seed, in which case all of the item's boilerplate is assumed to match,
    or it is found through the item's template. Both estimates are upper bounds on the true coverage.
    """
    item_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("n_items"))
    required_tokens = F.ceil(percent * F.col("n_tokens") / 100)
    flagged_seeds = checkpoint_and_clean_shuffle(
        lookup(
            seeds.withColumn("needed", required_tokens),
            item_counts.where(F.col("n_items") > COMMON_SEED_ITEM_THRESHOLD),
            ["seed"],
        )
    )
    templates = _build_templates(flagged_seeds.dropna(subset="n_items"), min_match)

    rare_seeds = flagged_seeds.where(F.isnull("n_items")).join(
        templates.select("item", "stock"), "item", "left"
    )
    remaining_tokens = (F.col("needed") - F.coalesce("stock", F.lit(0))).alias(
        "lacking"
    )
    seed_bounds = checkpoint_and_clean_shuffle(
        rare_seeds.groupBy("seed", "item", remaining_tokens).agg(
            (min_match * F.count("*")).alias("reach")
        )
    )
    matches = lookup(doc_seeds, seed_bounds, ["seed"], "inner")
    pair_bounds = matches.groupBy("key", "item", "lacking").agg(
        F.sum("reach").alias("reach")
    )
    rare_seed_pairs = pair_bounds.where("reach >= lacking").select("key", "item")
    return rare_seed_pairs.union(
        _find_template_pairs(doc_seeds, templates, min_match)
    ).distinct()


class _ExcerptIndex:
    """An inverted index of the seeds in a document's excerpt, so each item is tiled only against matching spans."""

    def __init__(self, tokens: list[str], positions: list[int], min_match: int):
        self._tokens = tokens
        self._positions = positions
        self._min_match = min_match
        self._starts = defaultdict(list)
        for start, seed in enumerate(self._seeds(tokens)):
            if positions[start + min_match - 1] - positions[start] < min_match:
                self._starts[seed].append(start)

    def _seeds(self, tokens: list[str]) -> Iterator[tuple[str, ...]]:
        return zip(*(tokens[step:] for step in range(self._min_match)), strict=False)

    def tiles(self, item: list[str]) -> list[tuple[int, int, int]]:
        starts = (
            start
            for seed in set(self._seeds(item))
            for start in self._starts.get(seed, ())
        )
        token_ids = {token: token_id for token_id, token in enumerate(item, 1)}
        text, positions = [], []
        for index in sorted(
            {start + step for start in starts for step in range(self._min_match)}
        ):
            if positions and positions[-1] != self._positions[index] - 1:
                # Token ids start at 1, so 0 is a separator that no tile can span.
                text.append(0)
                positions.append(-1)
            text.append(token_ids[self._tokens[index]])
            positions.append(self._positions[index])
        tiles = find_greedy_tiles(
            [token_ids[token] for token in item], text, self._min_match
        )
        return sorted(
            (tile.pattern_start, positions[tile.text_start], tile.length)
            for tile in tiles
        )


def _compute_tiles(batches: Batches, min_match: int) -> Batches:
    """Tile each candidate pair. Input must be sorted so that a document's excerpt precedes its candidate items."""
    excerpt = None
    for batch in batches:
        tiles = []
        for tokens, positions in zip(batch["tokens"], batch["positions"], strict=True):
            if positions.is_valid:
                excerpt = _ExcerptIndex(tokens.as_py(), positions.as_py(), min_match)
            else:
                tiles.append(excerpt.tiles(tokens.as_py()))
        items = batch.filter(batch["positions"].is_null())
        yield pa.record_batch(
            {
                "key": items["key"],
                "item_id": items["item_id"],
                "n_tokens": items["tokens"].value_lengths().cast(pa.int64()),
                "tiles": pa.array(tiles, TILES_TYPE),
            }
        )


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    percent: int,
    filter_bits: int,
) -> DataFrame:
    if min_match < 1 or not 0 < percent <= 100:
        raise ValueError("min_match must be positive, and percent between 1 and 100.")
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), text)
    items = items.mapInArrow(
        partial(_extract_item_seeds, min_match=min_match), ITEMS_SCHEMA
    )
    items = items.groupBy("tokens", "seeds").agg(F.min("item_id").alias("item_id"))
    items = checkpoint_and_clean_shuffle(
        items.withColumn("item", F.monotonically_increasing_id())
    )
    seeds = items.select(
        "item",
        F.size("tokens").alias("n_tokens"),
        F.posexplode("seeds").alias("start", "seed"),
    )

    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(seeds, filter_bits)
    )
    keyed_docs = select_id_and_text(docs).select(document_key().alias("key"), text)
    excerpts = checkpoint_and_clean_shuffle(
        keyed_docs.mapInArrow(
            partial(_extract_excerpts, seed_filter=seed_filter, min_match=min_match),
            EXCERPTS_SCHEMA,
        )
    )

    doc_seeds = excerpts.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    pairs = find_candidate_pairs(doc_seeds, seeds, min_match, percent)
    candidate_items = lookup(pairs, items.drop("seeds"), ["item"], "inner").drop("item")
    tiling_input = excerpts.drop("seeds").unionByName(
        candidate_items, allowMissingColumns=True
    )
    tiling_input = tiling_input.repartition("key").sortWithinPartitions(
        "key", F.isnull("positions")
    )
    tiled = tiling_input.mapInArrow(
        partial(_compute_tiles, min_match=min_match), TILED_SCHEMA
    )

    covered_tokens = F.aggregate(
        F.col("tiles.length"),
        F.lit(0).cast("long"),
        lambda total, length: total + length,
    )
    leaks = tiled.where(100 * covered_tokens >= percent * F.col("n_tokens"))
    return leaks.select(
        "key",
        "item_id",
        (covered_tokens / F.col("n_tokens")).alias("coverage"),
        "tiles",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    percent: int = 50,
    filter_bits: int = 26,
) -> DataFrame:
    """Flag documents whose tiles cover at least ``percent`` of the tokens of any ``benchmark`` item.

    Tokens are lowercase runs of letters and digits, and a tile spans at least ``min_match`` tokens. Returns one row
    per input row with ``doc_id``, ``contaminated``, ``n_items`` (the number of matching items), and the ``item_id``,
    ``coverage`` and ``tiles`` (zero-based token positions) of the best match. A clean document has coverage 0 and a
    null item and tiles. The filter size, ``2 ** filter_bits`` bits, affects performance but never the result.

    Documents and items with null text or fewer than ``min_match`` tokens never match. Items are deduplicated by their
    tokens, and ties in coverage go to the smallest item id. Rows with the same id and text get the same result, and
    ids may be null. If the benchmark is empty every document is clean; if ``docs`` is empty so is the result.
    Very long texts are searched in full, but only their excerpts are shuffled. Other columns are ignored.
    """

    def get_best_field(field: str) -> Column:
        return F.col("best")[field].alias(field)

    sort_key = F.struct(
        -F.col("coverage"), F.isnull("item_id"), "item_id", "coverage", "tiles"
    )
    leaks = _find_leaks(docs, benchmark, min_match, percent, filter_bits).groupBy("key")
    leaks = leaks.agg(F.count("*").alias("n_items"), F.min(sort_key).alias("best"))
    docs_with_leaks = docs.select(document_key().alias("key")).join(
        leaks, "key", "left"
    )
    contaminated = F.isnotnull("best").alias("contaminated")
    columns = [
        "key.doc_id",
        contaminated,
        "n_items",
        *map(get_best_field, ("item_id", "coverage", "tiles")),
    ]
    return docs_with_leaks.select(columns).fillna(0, ["n_items", "coverage"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    percent: int = 50,
    filter_bits: int = 26,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns."""
    contaminated_keys = (
        _find_leaks(docs, benchmark, min_match, percent, filter_bits)
        .select("key")
        .distinct()
    )
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return unpack_struct(rows.join(contaminated_keys, "key", "left_anti"), "row")
