"""Surface features that distinguish prose from low-quality text in any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlens.llm.arrays import (
    from_binary_array,
    list_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from lendlens.llm.words import WordSequences

BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>@^~=+_\\/{}[]",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    "n_words",
    "word_length",
    "words_per_line",
    *(f"{name}_share" for name in BYTE_CLASSES),
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
    "finished_line_share",
)


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = from_binary_array(texts, np.uint8)
    n_classes = len(BYTE_CLASSES) + 1
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    ).reshape(-1, n_classes)
    return dict(zip(BYTE_CLASSES, counts.T[:-1], strict=True))


def _distinct_and_max_counts(
    ids: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the number of distinct ids and the count of the most frequent id."""
    keys = np.sort(text_indices << 32 | ids)
    runs = run_offsets(keys)
    run_text_indices = keys[runs[:-1]] >> 32
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, np.diff(runs))
    return np.bincount(run_text_indices, minlength=n_texts), max_counts


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per full text. Ratios with a zero denominator are 0, so a null or empty text is all zeros."""
    words = WordSequences.of(texts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)

    def average_over_words(vocab_values: np.ndarray) -> np.ndarray:
        return row_sums(vocab_values[words.ids], words.offsets) / n_words

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    class_counts = _count_byte_classes(words.vocabulary)
    distinct_words, top_word_count = _distinct_and_max_counts(
        words.ids, offsets_to_row_indices(words.offsets), len(texts)
    )
    starts, bigram_offsets = words.windows(2)
    distinct_bigrams, _ = _distinct_and_max_counts(
        words.window_numbers(starts, 2),
        offsets_to_row_indices(bigram_offsets),
        len(texts),
    )

    raw_lines = pc.split_pattern(texts, "\n")
    lines = WordSequences.numbered(
        pc.ascii_trim_whitespace(raw_lines.flatten()), list_offsets(raw_lines)
    )
    is_nonblank = pc.binary_length(lines.vocabulary).to_numpy()[lines.ids] > 0
    has_terminal_punct = np.logical_or.reduce(
        [pc.ends_with(lines.vocabulary, mark).to_numpy(False) for mark in '.?"']
    )
    n_lines = row_sums(is_nonblank, lines.offsets)
    distinct_lines, _ = _distinct_and_max_counts(
        lines.ids[is_nonblank],
        offsets_to_row_indices(lines.offsets)[is_nonblank],
        len(texts),
    )

    features = {
        "n_words": words.counts,
        "word_length": average_over_words(word_lengths),
        "words_per_line": words.counts / np.maximum(n_lines, 1),
        **{
            f"{name}_share": count / n_bytes
            for name, count in _count_byte_classes(texts).items()
        },
        "short_word_share": average_over_words(word_lengths <= 3),
        "long_word_share": average_over_words(word_lengths >= 15),
        "letterless_word_share": average_over_words(
            class_counts["lower"] + class_counts["upper"] + class_counts["non_ascii"]
            == 0
        ),
        "distinct_word_share": distinct_words / n_words,
        "top_word_share": top_word_count / n_words,
        "stutter_share": row_sums(
            words.ids[starts] == words.ids[starts + 1], bigram_offsets
        )
        / n_words,
        "repeated_pair_share": (np.diff(bigram_offsets) - distinct_bigrams) / n_words,
        "repeated_line_share": (n_lines - distinct_lines) / np.maximum(n_lines, 1),
        "finished_line_share": row_sums(has_terminal_punct[lines.ids], lines.offsets)
        / np.maximum(n_lines, 1),
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
