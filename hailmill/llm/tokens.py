"""Batch encoding of texts to token ids with a pretrained tokenizer."""

import json
from collections.abc import Callable
from itertools import batched
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hailmill.llm import arrays

ID_TYPE = np.dtype("<u4")

_STRING_BATCH_SIZE = 256
_STEMS_PER_LINE = 200

# Letters that remain a single character after normalisation or lowercasing.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD = f"^[{_LETTERS}]+[[:punct:]]*$"

# Normalizers that never cross whitespace, and a probe text that must encode the same per word as whole.
_LOCAL_NORMALIZERS = {"NFC", "Lowercase", "Replace"}
_PROBE = (
    f" A Bé,  c's\n\n12 .\t'd É!? {' '.join(f'word{mark}' for mark in punctuation)} "
)


def _encode_deduplicated(
    strings: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = pc.dictionary_encode(strings)
    return encode(dict_array.dictionary).take(dict_array.indices)


def _flatten_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffer(encoded)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


class Encoder:
    """Encodes texts with the tokenizer defined by ``tokenizer_json``, a ``tokenizers`` JSON string.

    If the tokenizer discards whitespace, lowercases, splits letters from punctuation and uses an
    end-of-word suffix, a text's ids are the concatenated ids of its words. Each distinct word is
    then encoded only once, which is several times faster. Otherwise whole texts are encoded.

    Pass ``tokenizer`` to reuse an instance already built from the same ``tokenizer_json``.
    """

    def __init__(self, tokenizer_json: str, tokenizer: Tokenizer | None = None):
        self._tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        normalizer = config.get("normalizer") or {"normalizers": []}
        normalizer_types = {
            step["type"] for step in normalizer.get("normalizers", [normalizer])
        }
        suffix = config["model"].get("end_of_word_suffix")
        self._by_word = bool(suffix) and normalizer_types <= _LOCAL_NORMALIZERS
        if self._by_word:
            vocabulary = config["model"]["vocab"]
            self._word_ends = [
                vocabulary[token] for token in vocabulary if token.endswith(suffix)
            ]
            expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
            self._by_word = self.encode(pa.array([_PROBE]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets, without adding special tokens."""
        if not self._by_word:
            return _flatten_ids(self._encode_each(texts))
        words = pc.ascii_split_whitespace(texts)
        ids, word_offsets = _flatten_ids(
            _encode_deduplicated(words.flatten(), self._encode_words)
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, reusing one stem for those that differ only in case or trailing punctuation."""
        is_plain_word = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain_word, pc.ascii_lower(pc.ascii_rtrim(words, punctuation)), None
        )
        remainders = pc.if_else(is_plain_word, pc.utf8_ltrim(words, _LETTERS), words)
        parts = _encode_deduplicated(stems, self._encode_stems), _encode_deduplicated(
            remainders, self._encode_each
        )
        return pc.binary_join_element_wise(*parts, b"", null_handling="replace")

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode stems as space-joined lines, which halves the cost, then split on end-of-word tokens."""
        lines = map(
            " ".join, batched(stems.to_numpy(zero_copy_only=False), _STEMS_PER_LINE)
        )
        ids, _ = _flatten_ids(self._encode_each(pa.array(lines, pa.string())))
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(end_offsets) != len(stems):
            return self._encode_each(stems)
        return arrays.to_binary_array(ids, np.append(0, end_offsets))

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        encoded = [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for batch in batched(strings.to_pylist(), _STRING_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(encoded, pa.binary())
