from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lendlens.llm import maxplus
from lendlens.llm.piece_model import PieceModel
from lendlens.llm.pieces import decode_pieces, encode_pieces
from lendlens.llm.queries import PIECE_MODEL_FILE, encode_and_verify_pieces
from lendlens.llm.tables import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    records,
)

# Appending this protobuf message to a model file sets its type to unigram, keeping its pieces and scores.
UNIGRAM_MODEL_TYPE_BYTES = bytes([0x12, 2, 0x18, 1])


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path.read_bytes())


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(20)
    long_runs = [
        "a" * 501,
        " " * 150 + "x",
        "=" * 300,
        "ab" * 200,
        "".join(generator.words(200)),
        "😀梦\n" * 60,
    ]
    boundary_texts = [generator.prose(30)[:size] for size in (39, 40, 41, 79, 80)]
    short_texts = [generator.prose(generator.randint(1, 150)) for _ in range(12)]
    return [
        *short_texts,
        generator.prose(1500),
        *long_runs,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
    ]


def test_best_path_matches_exhaustive_search():
    rng = np.random.default_rng(21)
    sizes = [1, 3, 2, 4, 3, 2, 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]
    matrices[2][0] = -np.inf
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[step] for matrix, step in zip(matrices, pairwise(path))
        ),
    )
    assert maxplus.find_best_path(matrices, 0, 0) == list(best_path[:-1])
    first, second, third = matrices[1:4]
    assert maxplus.product(maxplus.product(first, second), third) == pytest.approx(
        maxplus.product(first, maxplus.product(second, third))
    )


@given(
    st.text("  aaeinst=.\né😀", min_size=40, max_size=120)
    | st.text("ab", min_size=40, max_size=120)
)
@settings(deadline=None, max_examples=150)
def test_best_boundary_states_match_sentencepiece_segmentation(
    model, library, raw_text
):
    text = model.normalize(raw_text)
    boundaries = [*range(0, len(text), 32), len(text)]
    path = maxplus.find_best_path(
        [model.transfer(text, left, right) for left, right in pairwise(boundaries)],
        0,
        0,
    )
    spans = [
        model.states(text, boundary)[state]
        for boundary, state in zip(boundaries, [*path, 0], strict=True)
    ]
    ids = []
    for (start, end), (next_start, _) in pairwise(spans):
        ids += (
            model.piece_ids(text[start:end])
            + model.encode([text[end:next_start]])[0].tolist()
        )
    assert ids == library.encode(raw_text)


@pytest.mark.parametrize("chunk_chars, fan_in", [(40, 7), (16_384, 64)])
def test_ids_match_sentencepiece_and_round_trip_at_any_chunk_size(
    spark, path, library, texts, chunk_chars, fan_in
):
    encoded = encode_pieces(
        documents(spark, enumerate(texts)), path, chunk_chars, fan_in
    )
    rows_by_id = collect_by_doc_id(decode_pieces(encoded, path))
    assert [rows_by_id[doc_id]["ids"] for doc_id in range(len(texts))] == [
        library.encode(text or "") for text in texts
    ]
    assert [rows_by_id[doc_id]["text"] for doc_id in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert all(row["round_trip"] for row in rows_by_id.values())
    assert rows_by_id[12]["n_chunks"] == len(texts[12]) // chunk_chars + 1


def test_unigram_model_returns_highest_scoring_segmentation(
    spark, path, library, tmp_path
):
    (tmp_path / "unigram.model").write_bytes(
        path.read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    )
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, library.vocab_size())
    }
    text = "".join(TextGenerator(22).words(120))
    normalized = library.normalize(text)
    best_scores = [0.0]
    for end in range(1, len(normalized) + 1):
        starts = range(max(end - 16, 0), end)
        best_scores.append(
            max(
                best_scores[start] + scores.get(normalized[start:end], -np.inf)
                for start in starts
            )
        )

    ids = (
        encode_pieces(documents(spark, [(1, text)]), tmp_path / "unigram.model", 33, 4)
        .first()
        .ids
    )
    assert library.decode(ids) == text
    assert (
        sum(library.get_score(ids))
        == best_scores[-1]
        > sum(library.get_score(library.encode(text)))
    )


def test_decoding_special_ids_matches_sentencepiece(model, library):
    id_lists = [[1, *library.encode(" two  gaps"), 2], [3 + 0xFF, 272], [272, 0], []]
    assert model.decode(pa.array([*id_lists, None])).to_pylist() == [
        *(library.decode(ids) for ids in id_lists),
        None,
    ]


def test_handles_duplicate_rows_null_ids_and_literal_whitespace_marker(spark, library):
    long_text = TextGenerator(23).prose(6000)
    other_text = TextGenerator(24).prose(6000)
    rows = [
        (1, long_text),
        (1, long_text),
        (1, other_text),
        (None, long_text),
        (None, None),
        (2, "a▁b"),
        (2, f"▁{long_text}"),
    ]
    actual = [
        (row["doc_id"], row["ids"], row["round_trip"])
        for row in records(encode_and_verify_pieces(documents(spark, rows)))
    ]
    expected = [
        (doc_id, library.encode(text or ""), doc_id != 2) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert encode_and_verify_pieces(documents(spark, [])).collect() == []
