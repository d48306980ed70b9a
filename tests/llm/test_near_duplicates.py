from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlens.llm import hyperminhash, near_duplicates
from lendlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    plan_tile_grids,
)
from lendlens.llm.shingles import PrefixIndex
from lendlens.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    records,
    words_of,
)


def reference_duplicate_groups(texts, width, percent):
    """Return each text's distinct shingle count and the lowest index in its connected component."""
    shingle_sets = []
    for text in texts:
        words = words_of((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and groups[a] != groups[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return list(zip(map(len, shingle_sets), groups, strict=True))


def build_sketches(hash_sets):
    return hyperminhash.sketch(
        np.concatenate(hash_sets), np.cumsum([0, *map(len, hash_sets)])
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    smallest = 0b0001_1010101010_1 << 37
    larger = 1 << 50
    registers = build_sketches(
        [np.array([7 << 56 | larger, 7 << 56 | smallest], np.uint64)]
    )[0]
    assert registers[7] == 4 << 10 | 0b1010101010
    assert np.count_nonzero(registers) == 1


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(
        list(np.random.default_rng(17).integers(0, 2**64, (300, 2000), np.uint64))
    )
    observed = np.mean(
        [np.count_nonzero((a == b) & (a > 0)) for a, b in combinations(registers, 2)]
    )
    assert hyperminhash.expected_collisions(2000, np.array([2000]))[0] == pytest.approx(
        observed, rel=0.1
    )


@pytest.mark.parametrize("union", [20, 200, 4000])
def test_pairs_at_threshold_share_a_band_and_disjoint_sets_do_not(union):
    hashes = np.random.default_rng(18).integers(0, 2**64, (500, union), np.uint64)
    subset_size = union * 85 // 100
    full_sketches = build_sketches(list(hashes))
    subset_sketches = build_sketches(list(hashes[:, :subset_size]))
    keys = [
        hyperminhash.band_keys(sketches, hyperminhash.rows_per_band(0.85, 1e-5))
        for sketches in (full_sketches, subset_sketches)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()
    assert len(np.unique(keys[0])) == keys[0].size
    estimates = [
        hyperminhash.estimate_jaccard(a, union, b[None], np.array([subset_size]))[0]
        for a, b in zip(full_sketches, subset_sketches)
    ]
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.005)


@pytest.mark.parametrize(
    "width, percent, tile_weight", [(3, 85, 6000), (5, 80, 500_000)]
)
def test_components_match_all_pairs_reference(spark, width, percent, tile_weight):
    generator = TextGenerator(19)
    template = generator.prose(150)
    passage = generator.prose(100)
    long_text = generator.prose(30_000)
    texts = [generator.edited(template, generator.randint(1, 7)) for _ in range(160)]
    texts += [
        f"{passage} {generator.prose(generator.randint(5, 25))}" for _ in range(50)
    ]
    edit_chain = [generator.prose(100)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    for n_extra in (100 - percent, 101 - percent):
        words = [f"w{n_extra}-{i}" for i in range(percent + width - 1 + n_extra)]
        texts += [" ".join(words), " ".join(words[:-n_extra])]
    texts += [
        *edit_chain,
        long_text,
        generator.edited(long_text, 50),
        *[texts[3]] * 40,
        "Two WORDS",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    generator.shuffle(texts)

    rows_by_id = collect_by_doc_id(
        find_near_duplicates(
            documents(spark, enumerate(texts)), width, percent, tile_weight=tile_weight
        )
    )
    actual = [
        (rows_by_id[doc_id]["n_shingles"], rows_by_id[doc_id]["component_id"])
        for doc_id in range(len(texts))
    ]
    assert actual == reference_duplicate_groups(texts, width, percent)
    assert all(
        row["kept"] == (row["doc_id"] == row["component_id"])
        for row in rows_by_id.values()
    )


def test_tile_grids_split_skewed_groups_and_cap_strips_at_text_count(spark):
    members_by_group = {
        "copies": [(200, True), *[(200, False)] * 1999],
        "near misses": [(200, True)] * 2000,
        "giants": [(10**6, True), (10**6, False)],
        "pair": [(200, True), (200, False)],
    }
    rows = [
        (group, *member)
        for group, members in members_by_group.items()
        for member in members
    ]
    grids = plan_tile_grids(
        create_small_df(spark, rows, "group string, weight long, is_probe boolean"),
        320_000,
    )
    shapes = {group: tuple(shape) for group, *shape in grids.collect()}
    assert shapes == {
        "copies": (1, 40),
        "near misses": (8, 8),
        "giants": (1, 2),
        "pair": (1, 1),
    }


def build_prefix_index(shingle_sets, percent):
    return PrefixIndex(
        np.array([shingle for shingles in shingle_sets for shingle in shingles]),
        np.cumsum([0, *map(len, shingle_sets)]),
        percent,
    )


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=12),
    st.integers(30, 100),
)
def test_prefix_filter_has_no_false_negatives(shingle_sets, percent):
    index = build_prefix_index(shingle_sets, percent)
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(first & second) >= percent * len(first | second):
            assert index.partners(a)[b] and index.partners(b)[a]


@pytest.mark.parametrize("texts", [500, 2_000])
def test_prefix_filter_prunes_pairs_below_threshold(texts):
    """Each set has one exact duplicate and a Jaccard similarity of 77% with every other set."""
    index = build_prefix_index(
        [
            [*range(100), *range(100 + i // 2 * 15, 115 + i // 2 * 15)]
            for i in range(texts)
        ],
        85,
    )
    assert sum(index.partners(i).sum() for i in range(texts)) == 2 * texts


def test_large_group_below_threshold_is_probed_only_by_possible_matches(
    spark, monkeypatch
):
    generator = TextGenerator(20)
    original_tile_links = near_duplicates._tile_links
    group_counts = []
    template = " ".join(f"clause{i}" for i in range(102))
    texts = [
        f"{template} {' '.join(f'own{i}-{j}' for j in range(15))}" for i in range(700)
    ]
    texts += [texts[i].rpartition(" ")[0] for i in generator.sample(range(700), 6)]

    def spy_tile_links(members, *args):
        group_counts.extend(
            members.groupBy("group").agg(F.count("*"), F.count_if("is_probe")).collect()
        )
        return original_tile_links(members, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    rows_by_id = collect_by_doc_id(
        find_near_duplicates(documents(spark, enumerate(texts)), 3, 85)
    )
    assert [
        (rows_by_id[doc_id]["n_shingles"], rows_by_id[doc_id]["component_id"])
        for doc_id in range(706)
    ] == reference_duplicate_groups(texts, 3, 85)
    # The large group is probed by its representative, then by the six near-duplicate pairs. All other groups are bounded in size.
    probe_counts = sorted(
        n_probes
        for _, size, n_probes in group_counts
        if size > near_duplicates.TEXTS_PER_STRIP + 2
    )
    assert probe_counts[0] == 1 and 2 <= probe_counts[-1] <= 12


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (4, "A b"),
        (4, "A b"),
        (4, "c"),
        (5, "d e"),
        (5, "d  e"),
        (None, "f"),
        (6, None),
        (7, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = sorted(
        (
            (row["doc_id"], " ".join(words_of(row["text"])))
            for row in records(deduplicated)
        ),
        key=str,
    )
    assert actual == [(4, "A b"), (4, "c"), (5, "d e"), (6, ""), (7, ""), (None, "f")]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
