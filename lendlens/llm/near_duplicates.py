"""Near-duplicate document clustering using LSH banding of HyperMinHash sketches and exact verification.

Exact duplicates are first collapsed into one node. Nodes that share a band are candidates, but candidate pairs are
never materialised. Instead, texts are compared in tiles of bounded size, in two passes:

1. Each bucket's members are compared with its leader. This is linear, and resolves every bucket of true duplicates.
2. In a bucket that still spans several components, the members outside the largest one are compared with all
   others, so every candidate pair is resolved. In a large group of texts just below the threshold, most have too many
   unique shingles to match each other, and only the remaining ones are compared with all members.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.columns import (
    document_key,
    select_id_and_text,
    sequence_from_one,
    unpack_struct,
)
from lendlens.llm.shingles import ShingleMatcher
from lendlens.llm.staging import checkpoint_and_clean_shuffle
from lendlens.operators.core.components import connected_components
from lendlens.operators.core.joins import lookup, salted_join

# Cost of a text's sketch, in shingles, when computing tile weight.
SKETCH_WEIGHT = 100
# Ratio of a grid column's weight to its group's probe weight, so that replicating probes to every column stays cheap.
COLUMN_TO_PROBE_RATIO = 4
# Minimum grid column weight, as a fraction of the maximum.
MIN_COLUMN_FRACTION = 1 / 32
# Short texts produce many pairs for their weight, so each grid axis is also split by text count, up to a small cap.
TEXTS_PER_STRIP = 256
STRIPS_BY_NUMBER = 16


def plan_tile_grids(members: DataFrame, tile_weight: int) -> DataFrame:
    """Compute each ``group``'s grid size: ``rows`` to partition its probes and ``columns`` to partition all members.

    Each row or column weighs at most about ``tile_weight``. A small probe set is cheap to replicate, so its group gets
    narrow columns, which spreads a large cluster of near-duplicates with one leader across many tasks.
    """
    probe_weight = F.sum(F.when(F.col("is_probe"), F.col("weight")))
    column_weight = F.least(
        F.greatest(
            COLUMN_TO_PROBE_RATIO * probe_weight,
            F.lit(MIN_COLUMN_FRACTION * tile_weight),
        ),
        F.lit(tile_weight),
    )

    def count_strips(by_weight: Column, texts: Column) -> Column:
        by_count = F.least(texts / TEXTS_PER_STRIP, F.lit(STRIPS_BY_NUMBER))
        return F.least(F.ceil(F.greatest(by_weight, by_count)), texts).cast("int")

    return members.groupBy("group").agg(
        count_strips(probe_weight / tile_weight, F.count_if("is_probe")).alias("rows"),
        count_strips(F.sum("weight") / column_weight, F.count("*")).alias("columns"),
    )


def _reduce_probes(
    members: DataFrame, texts: DataFrame, shingling: ShingleMatcher
) -> DataFrame:
    """In groups with many probes, probe with the members that have few unique shingles, if that set is smaller.

    The smaller text of a matching pair shares enough shingles to match a text of its own size. So every edge has an
    endpoint that meets this overlap bound even after excluding the shingles no other member has. Groups with no such
    member are dropped.
    """
    members = checkpoint_and_clean_shuffle(members)
    large_groups = checkpoint_and_clean_shuffle(
        members.where("is_probe")
        .groupBy("group")
        .count()
        .where(F.col("count") > TEXTS_PER_STRIP)
    )
    if large_groups.isEmpty():
        return members
    large_group_texts = (
        lookup(members, large_groups, ["group"], "inner")
        .join(texts, "node")
        .select("group", "node", "text")
    )
    shingle_hashes = large_group_texts.mapInArrow(
        shingling.hashes, "group long, node long, shingles array<long>"
    )
    by_shingle = shingle_hashes.select(
        "group", "node", F.explode("shingles").alias("shingle")
    ).groupBy("group", "shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).where("node = last")
    unique_counts = unique_shingles.groupBy("group", "node").agg(
        F.count("*").alias("own")
    )

    n_shingles = F.col("weight") - SKETCH_WEIGHT
    percent = shingling.percent
    meets_overlap_bound = (100 + percent) * (
        n_shingles - F.coalesce("own", F.lit(0))
    ) >= 2 * percent * n_shingles
    flagged_members = checkpoint_and_clean_shuffle(
        members.join(unique_counts, ["group", "node"], "left").withColumn(
            "suffices", meets_overlap_bound
        )
    )
    probe_counts = flagged_members.groupBy("group").agg(
        F.count_if("suffices").alias("fewer"), F.count_if("is_probe").alias("probes")
    )
    retained_members = lookup(
        flagged_members, probe_counts.where("fewer < probes"), ["group"]
    ).where(~F.col("fewer").eqNullSafe(0))
    is_probe = F.when(F.isnull("fewer"), F.col("is_probe")).otherwise(F.col("suffices"))
    return retained_members.withColumn("is_probe", is_probe).select(members.columns)


def _tile_links(
    members: DataFrame, texts: DataFrame, shingling: ShingleMatcher, tile_weight: int
) -> DataFrame:
    """Find the similarity edges between the probes and all members of each ``group``.

    Large groups are split into a grid, with probes partitioned into rows and members into columns, one task per tile.
    """

    def build_tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    members = checkpoint_and_clean_shuffle(members)
    num_rows, num_columns = (F.coalesce(name, F.lit(1)) for name in ("rows", "columns"))
    node_row, node_column = (
        F.pmod(F.xxhash64("node"), count).cast("int") + 1
        for count in (num_rows, num_columns)
    )
    target_tiles = F.transform(
        sequence_from_one(num_rows), lambda row: build_tile_key(row, node_column)
    )
    probe_tiles = F.transform(
        sequence_from_one(F.when(F.col("is_probe"), num_columns)),
        lambda column: build_tile_key(node_row, column),
    )
    assignments = lookup(
        members,
        plan_tile_grids(members, tile_weight).where(F.col("columns") > 1),
        ["group"],
    )
    assignments = assignments.select(
        "*", F.inline(F.array_union(target_tiles, probe_tiles))
    ).select(
        *("group", "row", "column", "node", "component"),
        (F.col("is_probe") & (F.col("row") == node_row)).alias("is_probe"),
        (F.col("column") == node_column).alias("is_target"),
    )
    tiles = assignments.join(texts, "node").groupBy("group", "row", "column")
    return checkpoint_and_clean_shuffle(
        tiles.applyInArrow(lambda table: shingling.link(table), "src long, dst long")
    )


def _assign_lsh_buckets(
    nodes: DataFrame, shingling: ShingleMatcher, max_miss: float
) -> DataFrame:
    """Return a row per ``node`` in each LSH ``bucket`` with multiple members, with the bucket's ``leader`` and ``size``."""
    banded = nodes.select("node", "registers").mapInArrow(
        partial(shingling.band, max_miss=max_miss), "node long, buckets array<long>"
    )
    entries = checkpoint_and_clean_shuffle(banded).select(
        "node", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return checkpoint_and_clean_shuffle(
        salted_join(
            entries,
            checkpoint_and_clean_shuffle(buckets.where(F.col("size") > 1)),
            ["bucket"],
            "inner",
            sizes="size",
        )
    )


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    shingling: ShingleMatcher,
    max_miss: float,
    tile_weight: int,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    memberships = _assign_lsh_buckets(nodes, shingling, max_miss)
    candidates = nodes.join(memberships.select("node").distinct(), "node")
    keyed_docs = docs.select(document_key().alias("key"), "text")
    weight = (F.col("n_shingles") + SKETCH_WEIGHT).alias("weight")
    texts = checkpoint_and_clean_shuffle(
        candidates.join(keyed_docs, "key")
        .dropDuplicates(["key"])
        .select("node", weight, "registers", "text")
    )
    weights = checkpoint_and_clean_shuffle(texts.select("node", "weight"))
    texts = texts.drop("weight")

    members = (
        memberships.select(F.col("leader").alias("group"), "node")
        .distinct()
        .join(weights, "node")
    )
    members = members.withColumns(
        {"component": F.col("node"), "is_probe": F.col("node") == F.col("group")}
    )
    edges = _tile_links(members, texts, shingling, tile_weight)
    components = checkpoint_and_clean_shuffle(connected_components(edges))

    node_components = weights.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    bucket_members = checkpoint_and_clean_shuffle(
        memberships.where(F.col("size") > 2)
        .select("bucket", "node")
        .join(node_components, "node")
    )
    component_counts = (
        bucket_members.groupBy("bucket", "component").count().groupBy("bucket")
    )
    bucket_stats = component_counts.agg(
        F.max(F.struct("count", "component")).component.alias("group"),
        F.sum("count").alias("size"),
        F.count("*").alias("components"),
    )
    unresolved_members = salted_join(
        bucket_members,
        checkpoint_and_clean_shuffle(bucket_stats.where(F.col("components") > 1)),
        ["bucket"],
        "inner",
        sizes="size",
    )
    # Buckets with the same largest component mostly hold the same nodes in different bands, so merge them into one group.
    merged_members = unresolved_members.select(
        "group", "node", "component", "weight"
    ).distinct()
    merged_members = merged_members.withColumn(
        "is_probe", F.col("component") != F.col("group")
    )
    second_pass_edges = _tile_links(
        _reduce_probes(merged_members, texts, shingling), texts, shingling, tile_weight
    )
    return (
        components
        if second_pass_edges.isEmpty()
        else connected_components(edges.union(second_pass_edges))
    )


def _label_duplicates(
    docs: DataFrame, shingling: ShingleMatcher, max_miss: float, tile_weight: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key in its cluster as ``winner``."""
    docs = select_id_and_text(docs)
    keyed_docs = docs.select(
        document_key().alias("key"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        "text",
    )
    schema = (
        keyed_docs.drop("text")
        .schema.add("n_shingles", "long")
        .add("registers", "binary")
    )
    sketches = checkpoint_and_clean_shuffle(
        keyed_docs.mapInArrow(shingling.sketch, schema)
    )

    by_digest = sketches.where(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "registers"
    )
    nodes = by_digest.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    nodes = checkpoint_and_clean_shuffle(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    components = _find_components(docs, nodes, shingling, max_miss, tile_weight)
    clustered = nodes.select("node", "digest", "key", "copies").join(
        components, "node", "left"
    )
    clustered = clustered.where(F.isnotnull("component") | (F.col("copies") > 1))
    clustered = checkpoint_and_clean_shuffle(
        clustered.withColumn("component", F.coalesce("component", "node"))
    )
    canonical_keys = clustered.groupBy("component").agg(
        F.min("key").alias("winner"), F.count("*").alias("size")
    )
    canonical_by_digest = salted_join(
        clustered, canonical_keys, ["component"], "inner", sizes="size"
    ).select("digest", "copies", "winner")
    rows = sketches.select(
        "key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"),
    )
    labelled = salted_join(
        rows,
        checkpoint_and_clean_shuffle(canonical_by_digest),
        ["digest"],
        sizes="copies",
    )
    return labelled.select(
        "key", "n_shingles", F.coalesce("winner", "key").alias("winner")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_miss: float = 1e-5,
    tile_weight: int = 500_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its cluster) and ``kept`` flag.

    Each text is represented as its set of ``shingle_words``-word shingles, with ASCII letters lowercased; a shorter
    text is one shingle. Two texts match if 100 * intersection >= ``percent`` * union, verified on the full sets,
    and clusters are the connected components. The LSH false negative rate is at most about ``max_miss`` at the
    threshold, and far lower for more similar pairs. Bucket sizes are not capped. A task holds texts totalling
    about twice ``tile_weight`` shingles, or two longer texts, which are compared in full.

    Null, empty and blank texts have no shingles, never match and are kept. Rows with the same id and text
    get the same result. Null ids sort last, and ties on id within a cluster keep the text with the smaller hash.
    Empty input returns no rows. Other columns are ignored.
    """
    return _label_duplicates(
        docs, ShingleMatcher(shingle_words, percent), max_miss, tile_weight
    ).select(
        "key.doc_id",
        "n_shingles",
        F.col("winner.doc_id").alias("component_id"),
        (F.col("key") == F.col("winner")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_miss: float = 1e-5,
    tile_weight: int = 500_000,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns. Repeated rows are deduplicated."""
    labelled = _label_duplicates(
        docs, ShingleMatcher(shingle_words, percent), max_miss, tile_weight
    )
    rows = docs.select(
        document_key().alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unpack_struct(
        rows.join(labelled.where(F.col("key") != F.col("winner")), "key", "left_anti"),
        "row",
    )
