import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlens.llm import contamination
from lendlens.llm.contamination import (
    find_candidate_pairs,
    drop_contaminated,
    find_contamination,
)
from lendlens.llm.tiling import find_greedy_tiles
from lendlens.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    records,
)


def reference_greedy_tiling(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while (
                    p + length < len(pattern)
                    and t + length < len(text)
                    and pattern[p + length] == text[t + length]
                ):
                    length += 1
                if length > best[2]:
                    best = (p, t, length)
        p, t, length = best
        if length < min_match:
            return tiles
        pattern[p : p + length], text[t : t + length] = [-1] * length, [-2] * length
        tiles.append(best)


def tokens_of(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def benchmark(spark, texts):
    return create_small_df(
        spark, enumerate(texts), "item_id long, text string"
    ).withColumn("tokens", F.lit(0))


@given(
    st.lists(st.integers(1, 3), max_size=50),
    st.lists(st.integers(1, 3), max_size=60),
    st.integers(1, 6),
)
@settings(deadline=None, max_examples=300)
def test_running_karp_rabin_matches_reference_greedy_tiling(pattern, text, min_match):
    for variant in (text, text[:9] + pattern[20:] + pattern[:30]):
        assert find_greedy_tiles(
            pattern, variant, min_match
        ) == reference_greedy_tiling(pattern, variant, min_match)


@pytest.fixture(scope="module")
def planted():
    text_gen = TextGenerator(5)
    items = [text_gen.words(40) for _ in range(5)]
    prefix = text_gen.prose(7)
    template = text_gen.prose(20)

    def build_document(*parts):
        return " ".join(
            [
                text_gen.prose(15),
                *(f"{' '.join(part)} filler" for part in parts),
                text_gen.prose(15),
            ]
        )

    texts = [
        build_document(items[0]),
        build_document(items[1][25:], items[1][10:25], items[1][:10]),
        build_document(items[2]).upper().replace(" ", ",\n"),
        build_document(items[3][:20]),
        build_document(items[3][:19]),
        build_document(items[3][:12], items[3][:12]),
        build_document(*(items[4][i : i + 4] for i in range(0, 40, 4))),
        build_document(items[4], items[0]),
        build_document(template.split()),
        *(f"{prefix} {text_gen.prose(30)}" for _ in range(10)),
        *EDGE_CASE_TEXTS,
    ]
    questions = [f"{prefix} {text_gen.prose(15)}" for _ in range(12)] + [
        f"{template} {text_gen.prose(6)}" for _ in range(12)
    ]
    texts.append(build_document(questions[3].split()[-6:], prefix.split()))
    return texts, [*map(" ".join, items), *questions, None, "", "one"]


@pytest.mark.parametrize("filter_bits", [26, 6])
def test_contamination_matches_all_pairs_tiling(spark, planted, filter_bits):
    texts, items = planted
    docs = documents(spark, enumerate(texts))
    result = collect_by_doc_id(
        find_contamination(
            docs, benchmark(spark, [*items, items[0]]), filter_bits=filter_bits
        )
    )
    assert [i for i in sorted(result) if result[i]["contaminated"]] == [
        0,
        1,
        2,
        3,
        7,
        8,
        len(texts) - 1,
    ]
    for doc_id, text in enumerate(texts):
        matches = []
        for item_id, item in enumerate(map(tokens_of, items)):
            tiles = sorted(reference_greedy_tiling(item, tokens_of(text), 5))
            coverage = sum(tile[2] for tile in tiles) / max(len(item), 1)
            if coverage >= 0.5:
                matches.append((-coverage, item_id, tiles))
        row = result[doc_id]
        tiles = row["tiles"] and [tuple(tile.values()) for tile in row["tiles"]]
        assert (-row["coverage"], row["item_id"], tiles) == min(
            matches, default=(0, None, None)
        )
        assert row["n_items"] == len(matches)


def test_drop_contaminated_scans_full_text_and_preserves_columns_and_duplicates(spark):
    text_gen = TextGenerator(6)
    item = text_gen.prose(30)
    rows = [
        (1, f"{text_gen.prose(100_000)} {item}"),
        (2, item),
        (2, item),
        (2, "clean"),
        (None, item),
    ]
    rows += [(None, None)] * 2
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, benchmark(spark, [item]))
    assert clean_df.columns == docs.columns
    assert sorted(
        ((row["doc_id"], row["text"]) for row in records(clean_df)), key=str
    ) == [rows[3], *rows[-2:]]


def test_empty_tables(spark):
    text = TextGenerator(7).prose(30)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [text])).collect()
        == []
    )
    assert (
        not find_contamination(documents(spark, [(1, text)]), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_candidate_pairs_require_enough_seeds_to_reach_coverage_threshold(spark):
    prefix = list(range(10))
    items = {
        item: [*prefix, *range(100 * item, 100 * item + 26)] for item in range(1, 10)
    }
    items |= {10: list(range(1000, 1036)), 11: [2000] * 36}
    seeds = [
        (item, 40, start, seed)
        for item, hashes in items.items()
        for start, seed in enumerate(hashes)
    ]
    shared = {
        "lead-in alone": prefix,
        "lead-in and five tokens": [*prefix, 110],
        "lead-in and ten tokens": [*prefix, 110, 120],
        "fifteen tokens": [1000, 1010, 1020],
        "twenty tokens": [1000, 1010, 1020, 1030],
        "one seed throughout": [2000],
    }
    hits = create_small_df(
        spark,
        [(key, seed) for key, hashes in shared.items() for seed in hashes],
        "key string, seed long",
    )
    pairs = find_candidate_pairs(
        hits,
        create_small_df(spark, seeds, "item long, n_tokens int, start int, seed long"),
        5,
        50,
    )
    assert set(pairs.collect()) == {
        ("lead-in and ten tokens", 1),
        ("twenty tokens", 10),
        ("one seed throughout", 11),
    }


@pytest.mark.parametrize("size", [100, 400])
def test_templated_benchmark_does_not_cause_join_explosion(spark, monkeypatch, size):
    text_gen = TextGenerator(8)
    original_lookup = contamination.lookup
    join_row_counts = []
    template = text_gen.words(30)
    slot_values = [[f"gap{i}x{j}" for j in range(8 + i % 3)] for i in range(size)]
    items = [
        " ".join([*template[:18], *slot_value, *template[18:]])
        for slot_value in slot_values
    ]
    texts = [
        " ".join([f"start{i}", *template[2 : 7 + i % 10], "end"]) for i in range(size)
    ] + [" ".join(template)]

    def spy_lookup(*args):
        joined_df = original_lookup(*args)
        join_row_counts.extend(
            [joined_df.count()] if "key" in joined_df.columns else []
        )
        return joined_df

    monkeypatch.setattr(contamination, "lookup", spy_lookup)
    result = collect_by_doc_id(
        find_contamination(documents(spark, enumerate(texts)), benchmark(spark, items))
    )
    assert {
        doc_id: row["n_items"] for doc_id, row in result.items() if row["contaminated"]
    } == {size: size}
    assert sum(join_row_counts) < 30 * size
