import heapq
import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlens.llm.huffman import CanonicalCode, compute_code_lengths
from lendlens.llm.queries import WORD_TOKENIZER_FILE, huffman_token_files
from lendlens.llm.tables import get_tokenizer_path
from lendlens.llm.text_encoder import TextEncoder
from lendlens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    records,
)


def reference_token_ids(tokenizer_file, texts):
    encodings = Tokenizer.from_file(
        str(get_tokenizer_path(tokenizer_file))
    ).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [[*encoding.ids, 1] for encoding in encodings]


def collect_sorted_by_start(df):
    return sorted(records(df), key=lambda row: row["start"])


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=8), st.integers(3, 5))
@settings(deadline=None)
def test_length_limited_code_is_optimal_prefix_code(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    feasible = (
        candidate
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    assert lengths.max() <= max_bits
    assert (2.0**-lengths).sum() == 1
    assert lengths @ counts == min(
        np.dot(candidate, sorted(counts, reverse=True)) for candidate in feasible
    )


def test_non_binding_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(1).integers(1, 500, 300)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(counts, 24).astype(int) @ counts == cost


def test_canonical_codes_are_ordered_by_length_and_id():
    payload, checkpoints = CanonicalCode.from_lengths(
        np.array([2, 1, 3, 0, 3], np.uint8)
    ).encode(np.array([1, 0, 2, 4]), block_tokens=2)
    assert payload == bytes([0b0_10_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 3]


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="room"):
        compute_code_lengths(np.ones(9, int), 3)


@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 9),
    st.sampled_from([6, 24]),
)
@settings(deadline=None)
def test_blocks_decode_independently(ids, block_tokens, max_bits):
    code = CanonicalCode.from_lengths(
        compute_code_lengths(2 ** np.arange(40), max_bits)
    )
    payload, checkpoints = code.encode(np.array(ids), block_tokens)
    for index in range(len(checkpoints)):
        expected = ids[index * block_tokens : (index + 1) * block_tokens]
        assert (
            code.decode(payload, checkpoints[[index]], block_tokens)[
                0, : len(expected)
            ].tolist()
            == expected
        )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = get_tokenizer_path(WORD_TOKENIZER_FILE).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.text("aAsStéÉßÿÞ×İΣ'1.,.,!$;)<  \n\xa0\u0301", max_size=40)
        | st.text(max_size=20),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_word_level_fast_path_matches_reference_tokenizer(encoders, samples):
    encoder, reference = encoders
    ids, offsets = encoder.encode(pa.array(samples))
    assert encoder.works_by_word
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference.encode(text).ids for text in samples
    ]


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(1)
    tokenizer_edge_cases = [
        "It's <|endoftext|> ΟΔΟΣ 123",
        "e ́é a<|startoftext|>b",
        "x" * 5000,
    ]
    return [
        *(generator.prose(generator.randint(1, 200)) for _ in range(60)),
        generator.prose(40_000),
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "files")
    rows = [(3 * index - 50, text) for index, text in enumerate(texts)]
    docs_df = documents(spark, [*rows, rows[-1], (None, "no id")])
    write_token_files(
        docs_df,
        path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        1,
        max_bits=12,
        block_tokens=16,
        segment_bytes=4000,
    )
    return path


def test_token_files_contain_all_rows_in_doc_id_order(spark, texts, folder):
    expected = reference_token_ids(WORD_TOKENIZER_FILE, [*texts, texts[-1], "no id"])
    rows = collect_sorted_by_start(read_token_files(spark, folder))
    assert [row["ids"] for row in rows] == expected
    assert [row["start"] for row in rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    assert (rows[0]["doc_id"], rows[-1]["doc_id"]) == (-50, None)

    segments = pq.read_table(f"{folder}/segments")
    assert segments["start"].to_pylist() == sorted(segments["start"].to_pylist())
    assert sum(map(len, segments["payload"].to_pylist())) < sum(map(len, expected))
    assert max(pq.read_table(f"{folder}/code")["bits"].to_pylist()) == 12


@pytest.mark.parametrize("first, end", [(0, 1), (37, 5003), (30_000, 30_016)])
def test_reads_arbitrary_token_range(spark, texts, folder, first, end):
    all_tokens = [
        token
        for ids in reference_token_ids(WORD_TOKENIZER_FILE, texts)
        for token in ids
    ]
    rows = collect_sorted_by_start(read_token_files(spark, folder, first, end))
    assert rows[0]["start"] == first
    assert [token for row in rows for token in row["ids"]] == all_tokens[first:end]


def test_corrupt_payload_raises(spark, folder, tmp_path):
    # Truncate the payloads to simulate corruption.
    corrupt_df = spark.read.parquet(f"{folder}/segments").withColumn(
        "payload", F.substring("payload", 2, 99)
    )
    corrupt_df.write.parquet(f"{tmp_path}/segments")
    spark.read.parquet(f"{folder}/code").write.parquet(f"{tmp_path}/code")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts(spark, texts, tmp_path):
    tokenizer_file = "byte_bpe_50k.json"
    write_token_files(
        documents(spark, enumerate(texts)),
        str(tmp_path),
        get_tokenizer_path(tokenizer_file),
        1,
    )
    assert [
        row["ids"]
        for row in collect_sorted_by_start(read_token_files(spark, str(tmp_path)))
    ] == reference_token_ids(tokenizer_file, texts)


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None), (2, "")], [[1], [1]])]
)
def test_round_trips_corpus_with_at_most_one_distinct_token(
    spark, tmp_path, rows, expected
):
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        1,
    )
    assert [
        row["ids"]
        for row in collect_sorted_by_start(read_token_files(spark, str(tmp_path)))
    ] == expected


def test_report_checksums_match_sample_documents(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    report = collect_by_doc_id(huffman_token_files(spark, sample_dir))
    start = 0
    for doc_id, ids in zip(
        sample["doc_id"].to_pylist(),
        reference_token_ids(WORD_TOKENIZER_FILE, sample["text"].to_pylist()),
    ):
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert report.pop(doc_id) == {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum,
        }
        start += len(ids)
    assert not report
