"""Encode full texts to token ids that exactly match the output of the tokenizers library."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendlens.llm.arrays import to_list_array, list_offsets, sizes_to_offsets
from lendlens.llm.words import WordEncoder, WordSequences

# Lowercase Latin-1 letters. Unicode normalisation leaves them unchanged, and their uppercase forms map to them one-to-one.
LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Allowed trailing punctuation. Excludes apostrophes and angle brackets, which could start a contraction or special token.
PUNCTUATION = '!"#$%&)*,.:;?'
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{PUNCTUATION}]*$"
# The fast path is enabled only if it matches the tokenizer's output on this synthetic text.
PROBE_TEXT = f"  It's One,\ttwo. \r\n\x0b\x0c 3 of the é ́x {LETTERS}{PUNCTUATION} {LETTERS.upper()}, {' '.join(LETTERS)} "
ENCODE_BATCH_SIZE = 1000


class TextEncoder:
    """Encodes text with any tokenizer, with a fast path for tokenizers that ignore case and whitespace.

    The fast path encodes each distinct word once and passes plain words directly to the model, since the library
    spends most of its time on normalisation and pre-tokenization.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._parts = WordEncoder(self._encode_parts)
        self.works_by_word = False
        if tokenizer.pre_tokenizer:
            self._spelling = {
                ord(char): tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
                for char in LETTERS
            }
            self.works_by_word = to_list_array(
                *self._encode_by_word(pa.array([PROBE_TEXT]))
            ) == self._encode_each([PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, without special tokens, and per-text offsets. Null texts have no tokens."""
        if self.works_by_word:
            return self._encode_by_word(texts)
        id_lists = self._encode_each(texts.fill_null("").to_pylist())
        return id_lists.flatten().to_numpy(), list_offsets(id_lists)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids, sizes = [], []
        for start in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = texts[start : start + ENCODE_BATCH_SIZE]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(
            np.array(ids, np.int32), sizes_to_offsets(np.array(sizes, int))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordSequences.of(texts)
        lowercased = pc.utf8_lower(words.vocabulary)
        punct_separated = pc.binary_join_element_wise(
            pc.ascii_rtrim(lowercased, PUNCTUATION),
            pc.utf8_ltrim(lowercased, LETTERS),
            " ",
        )
        parts = WordSequences.of(
            pc.if_else(
                pc.match_substring_regex(words.vocabulary, PLAIN_WORD_PATTERN),
                punct_separated,
                words.vocabulary,
            )
        )
        ids, word_offsets = self._parts.encode(parts)
        positions, offsets = words.expanded(to_list_array(ids, word_offsets))
        return ids[positions], offsets

    def _encode_parts(self, parts: list[str]) -> pa.ListArray:
        is_plain = np.fromiter(
            map(frozenset(LETTERS).issuperset, parts), bool, len(parts)
        )
        plain_parts, other_parts = (
            np.array(parts, object)[mask].tolist() for mask in (is_plain, ~is_plain)
        )
        pretokenized = (
            part if part.isascii() else part.translate(self._spelling)
            for part in plain_parts
        )
        plain_ids = [
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, pretokenized)
        ]
        id_lists = pa.concat_arrays(
            [pa.array(plain_ids, pa.list_(pa.int32())), self._encode_each(other_parts)]
        )
        return id_lists.take(np.argsort(np.argsort(~is_plain, kind="stable")))
