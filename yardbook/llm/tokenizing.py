"""Encode text with the tokenizers library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from yardbook.llm.batches import binary_array, flatten_bytes, list_array, iter_slices

MAX_REMEMBERED_BYTES = 48 << 20

_IDS_TYPE = pa.list_(pa.uint32())
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = "It's  a Probe,\n\twith 12 kinds of\r\nspace . é ́x\x0b\x0cend "


class TextEncoder:
    """Encodes batches of texts, without special tokens, using a tokenizer's JSON definition.

    If the tokenizer lowercases, drops whitespace and splits punctuation from letters, a text's ids
    are the concatenation of its words' ids, which are cached. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core, so avoid oversubscribing the CPUs.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS_TYPE)
        probe = pa.array([_PROBE_TEXT])
        added = self._tokenizer.get_added_tokens_decoder().values()
        probe_matches = self._encode_by_word(probe).equals(self._ask(probe))
        self.by_word = probe_matches and all(
            t.content.split() == [t.content] for t in added
        )

    def _ask(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], _IDS_TYPE)]
        for chunk in iter_slices(texts, 1 << 16):
            batch = texts[chunk].to_pylist()
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded.append(pa.array([result.ids for result in results], _IDS_TYPE))
        return pa.concat_arrays(encoded)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and storing any cache misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        input_indices = pc.index_in(self._words, value_set=words)
        cache_slots = np.full(len(words), -1)
        cache_slots[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_slots < 0)
        cache_slots[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._ask(words.take(misses))])
        return self._ids.take(cache_slots)

    def _encode_spellings(self, raw_words: pa.Array) -> pa.Array:
        """Like :meth:`_look_up`, but "Word," and "word." share the cache entry for "word"."""
        is_plain = pc.match_substring_regex(raw_words, _PLAIN_WORD)
        data, offsets = flatten_bytes(
            pc.if_else(is_plain, pc.ascii_lower(raw_words), raw_words)
        )
        stripped = pc.if_else(
            is_plain, pc.ascii_rtrim(raw_words, _PUNCTUATION), raw_words
        )
        boundaries = offsets.repeat(2)[:-1]
        boundaries[1::2] += pc.binary_length(stripped).to_numpy()
        segments = binary_array(data, boundaries).cast(pa.string()).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return list_array(ids.values, ids.offsets.to_numpy()[::2])

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        raw_words = word_lists.values.dictionary_encode()
        ids = self._encode_spellings(raw_words.dictionary).take(raw_words.indices)
        return list_array(ids.values, ids.offsets.take(word_lists.offsets).to_numpy())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null text produces an empty list."""
        texts = texts.cast(pa.string()).fill_null("")
        return self._encode_by_word(texts) if self.by_word else self._ask(texts)


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which the byte-level pre-tokenizer always splits.

    These are whitespace after non-whitespace, punctuation after a Latin letter, and a Latin letter
    after a single newline. Boundaries that need more than three bytes of lookbehind are not marked.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3, prev2, prev1 = (padded[shift : shift + len(data)] for shift in range(3))
    may_follow_space = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    starts = ((data == 0x20) | (data == 0x0A)) & ~may_follow_space
    starts[1:] |= (
        starts[:-1] & (prev1[1:] == 0x0A) & (_is_letter(data[1:]) | (data[1:] == 0xC3))
    )
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    follows_letter = _is_letter(prev1) | ((prev2 == 0xC3) & (prev1 | 0x20 != 0xB7))
    is_punctuation = np.logical_or.reduce(
        [data == mark for mark in _PUNCTUATION.encode()]
    )
    return starts | (is_punctuation & follows_letter)


class ByteLevelEncoder(TextEncoder):
    """A :class:`TextEncoder` that caches words for byte-level tokenizers, which preserve spaces.

    Caching requires the standard split pattern, no normalizer, and no added tokens that could span
    a word boundary. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        config = json.loads(definition)
        standard_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        is_standard = standard_config.items() <= (config["pre_tokenizer"] or {}).items()
        may_split_added_token = any(
            any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            or set(token["content"]) & set(_PUNCTUATION)
            for token in config["added_tokens"]
        )
        self.by_word &= (
            is_standard and not config["normalizer"] and not may_split_added_token
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(_word_starts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )
