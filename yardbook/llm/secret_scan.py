"""Detect and redact secrets using known patterns and randomness tests.

Matches of the three base patterns are always reported. Every encoded token also goes through a
battery of randomness tests. Truly random tokens have uniform p-values, while those of identifiers
and paths cluster near zero, less strongly for shorter tokens. The first pass over the corpus
therefore builds a p-value histogram per stratum (an encoding and a half-octave length bucket). Each
stratum uses the lowest threshold that meets the false discovery rate, or reports nothing if none
does (see :mod:`yardbook.llm.false_discoveries`). The second pass reports the findings. No text is
shuffled.

A token is a maximal alphanumeric run, with or without the two extra characters of base64 or
base64url. A key is therefore also tested separately from its prefix or surrounding path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.batches import (
    make_batched_udf,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    runs,
    split_batches,
)
from yardbook.llm.corpus import as_column, text_or_empty
from yardbook.llm.false_discoveries import P_VALUE_THRESHOLDS, choose_p_value_threshold
from yardbook.llm.randomness import ENCODINGS, infer_encodings, randomness_p_values
from yardbook.sources.tables import read_table

# Maps each kind to (regex, minimum secret length). The last capture group is the secret. The whole
# match is reported, but only the secret is redacted.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM = "random"
REDACTION = "[SECRET]"

# Same minimum as the "assign" pattern. Much shorter tokens have too little entropy to be
# distinguished from identifiers.
MIN_TOKEN_LENGTH = 8

# Per-character contribution to the z-score of source code identifiers, keyed by the encoding's
# number of character classes. The tests have less power on single-case encodings.
_DEVIATION_PER_CHARACTER = {2: 0.13, 3: 0.31}
_SLICE_BYTES = 1 << 20
_LENGTH_CLASSES = 64
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _build_membership_table(characters: str) -> bytes:
    """Build a ``bytes.translate`` table that maps ``characters`` to 1 and all other bytes to 0."""
    return bytes(chr(byte) in characters for byte in range(256))


_ALPHABETS = [
    _build_membership_table("".join(ENCODINGS[name]))
    for name in ("base62", "base64", "base64url")
]
_DIGIT_OR_UPPERCASE = _build_membership_table("".join(ENCODINGS["upper_base36"]))


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield leftmost non-overlapping matches, converting only matching rows to Python strings."""
    compiled = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    ):
        yield from ((row, match) for match in compiled.finditer(texts[row].as_py()))


class _Finding(NamedTuple):
    """A matched span. The secret itself runs from ``secret_start`` to ``end``."""

    kind: str
    start: int
    end: int
    secret_start: int


class _ScoredTokens(NamedTuple):
    """Distinct tokens with their strata and p-values. ``p`` is -1 for non-encoded tokens."""

    tokens: pa.Array
    strata: np.ndarray
    p: np.ndarray


def _find_tokens(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the (row, start byte, end byte) spans and the dictionary-encoded tokens.

    Tokens are ordered by position, then by descending length.
    """
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], 0)
    origins = offsets + np.arange(len(offsets))
    raw = data.tobytes()
    # Skip plain words, which have no digit or uppercase letter after the first character.
    markers = np.flatnonzero(np.frombuffer(raw.translate(_DIGIT_OR_UPPERCASE), bool))
    span_keys = []
    for alphabet in _ALPHABETS:
        spans = np.stack(runs(np.frombuffer(raw.translate(alphabet), bool)))
        starts, ends = spans[:, spans[1] - spans[0] >= min_length]
        is_candidate = np.searchsorted(markers, starts, "right") < np.searchsorted(
            markers, ends
        )
        span_keys.append(
            starts[is_candidate] * len(data) + len(data) - ends[is_candidate]
        )
    starts, trailing_bytes = np.divmod(np.unique(np.concatenate(span_keys)), len(data))
    ends = len(data) - trailing_bytes
    rows = np.searchsorted(origins, starts, "right") - 1
    lengths = ends - starts
    tokens = binary_array(
        data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    return (
        np.stack([rows, starts - origins[rows], ends - origins[rows]]),
        tokens.dictionary_encode(),
    )


def _score_tokens(tokens: pa.Array) -> _ScoredTokens:
    encodings = infer_encodings(*flatten_bytes(tokens))
    p_values = np.full(len(tokens), -1.0)
    for encoding_id, encoding in enumerate(ENCODINGS):
        if len(indices := np.flatnonzero(encodings == encoding_id)):
            p_values[indices] = randomness_p_values(
                *flatten_bytes(tokens.take(indices)), encoding
            )
    length_classes = (2 * np.log2(pc.binary_length(tokens).to_numpy())).astype(np.int64)
    return _ScoredTokens(tokens, encodings * _LENGTH_CLASSES + length_classes, p_values)


def _empty_histogram() -> list[int]:
    return [0] * (len(P_VALUE_THRESHOLDS) + 1)


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector calibrated on a corpus. ``counts`` holds a p-value histogram per stratum."""

    counts: Mapping[int, Sequence[int]]
    false_discovery_rate: float = 0.05
    min_length: int = MIN_TOKEN_LENGTH

    def _cut_off(self, stratum: int) -> float:
        encoding_id, length_class = divmod(stratum, _LENGTH_CLASSES)
        n_char_classes = len(list(ENCODINGS.values())[encoding_id])
        expected_z = (
            2 ** ((length_class + 0.5) / 2) * _DEVIATION_PER_CHARACTER[n_char_classes]
        )
        counts = self.counts.get(stratum, _empty_histogram())
        return choose_p_value_threshold(counts, expected_z, self.false_discovery_rate)

    def _random_spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (row, start, end) for tokens that meet their threshold, skipping nested spans."""
        spans, tokens = _find_tokens(texts, self.min_length)
        _, strata, p_values = _score_tokens(tokens.dictionary)
        is_random = p_values >= P_VALUE_THRESHOLDS[0]
        for stratum in np.unique(strata[is_random]).tolist():
            is_random[strata == stratum] = p_values[strata == stratum] >= self._cut_off(
                stratum
            )
        for row, row_spans in groupby(
            spans.T[is_random[tokens.indices]].tolist(), itemgetter(0)
        ):
            raw = texts[row].as_buffer().to_pybytes()
            byte_pos = 0
            char_pos = 0
            for _, start, end in row_spans:
                if end > byte_pos:
                    char_pos = char_pos + len(raw[byte_pos:end].decode())
                    byte_pos = end
                    yield row, char_pos - (end - start), char_pos

    def _findings(self, texts: pa.Array) -> list[list[_Finding]]:
        findings: list[list[_Finding]] = [[] for _ in range(len(texts))]
        base_spans = set()
        for kind, (pattern, min_secret_length) in BASE_PATTERNS.items():
            for row, match in _find_matches(texts, pattern):
                start, end = match.span(match.re.groups)
                if end - start >= min_secret_length:
                    findings[row].append(_Finding(kind, match.start(), end, start))
                    base_spans.add((row, start, end))
        for row, start, end in self._random_spans(texts):
            if (row, start, end) not in base_spans:
                findings[row].append(_Finding(RANDOM, start, end, start))
        return [sorted(spans, key=lambda span: span.start) for spans in findings]

    def _spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        return [
            [finding[:3] for finding in findings] for findings in self._findings(texts)
        ]

    def _find(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._spans(texts), _SPANS_TYPE)

    def _redact(self, texts: pa.Array) -> pa.Array:
        """Return the redacted texts, with null for rows that contain no secret."""
        redacted: list[str | None] = [None] * len(texts)
        for row, spans in enumerate(self._findings(texts)):
            if spans:
                text, segments, cursor = texts[row].as_py(), [], 0
                for start, end in sorted(
                    (span.secret_start, span.end) for span in spans
                ):
                    if start >= cursor:
                        segments.append(text[cursor:start])
                    cursor = max(cursor, end)
                redacted[row] = REDACTION.join([*segments, text[cursor:]])
        return pa.array(redacted, pa.string())

    def find(self, text: Column | str = "text") -> Column:
        """Return all secrets in the text as structs of ``kind``, ``start`` and ``end``.

        Offsets are in code points and ends are exclusive. An assignment's span includes its name.
        Spans are ordered by start and then by kind, base kinds first; different kinds may overlap.
        Null or empty text produces an empty array.
        """
        return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
        return make_batched_udf(self._find, return_type, _SLICE_BYTES)(
            text_or_empty(text)
        )

    def redact(self, text: Column | str = "text") -> Column:
        """Replace secrets with ``[SECRET]``, merging overlapping spans. Nulls are preserved.

        For an assignment, the value is redacted and the name is kept.
        """
        redacted = make_batched_udf(self._redact, "string", _SLICE_BYTES)(
            text_or_empty(text)
        )
        return F.coalesce(redacted, as_column(text))


def calibrate_scanner(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    min_length: int = MIN_TOKEN_LENGTH,
) -> SecretScanner:
    """Build a scanner from the p-values of ``text`` tokens of at least ``min_length`` characters.

    Tokens are deduplicated, so the false discovery rate applies to distinct tokens. One row per
    stratum and bin is collected to the driver, a few thousand at most. For an empty table, the
    thresholds fall back on token length. Other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("the battery needs tokens of at least two characters")

    def bin_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            tokens, strata, p = _score_tokens(
                _find_tokens(batch["text"], min_length)[1].dictionary
            )
            binned = {
                "token": tokens,
                "stratum": strata,
                "bin": np.digitize(p, P_VALUE_THRESHOLDS),
            }
            yield pa.record_batch(binned).filter(pa.array(p >= 0))

    bin_counts = (
        documents.select(text_or_empty().alias("text"))
        .mapInArrow(bin_tokens, "token binary, stratum bigint, bin bigint")
        .select(F.xxhash64("token"), "stratum", "bin")
        .distinct()
        .groupBy("stratum", "bin")
        .count()
    )
    counts = defaultdict(_empty_histogram)
    for stratum, bin_index, n_tokens in bin_counts.collect():
        counts[stratum][bin_index] = n_tokens
    return SecretScanner(dict(counts), false_discovery_rate, min_length)


def redact_documents(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Redact ``text`` and recompute ``n_chars`` if present, preserving all rows and columns."""
    redacted = documents.withColumn("text", scanner.redact())
    if "n_chars" not in documents.columns:
        return redacted
    data_type = documents.schema["n_chars"].dataType
    return redacted.withColumn("n_chars", F.length("text").cast(data_type))


def query_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts by kind, a hash of its base findings and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    documents = read_table(spark, data_dir, "documents")
    scanned = documents.select(
        "doc_id", calibrate_scanner(documents).find().alias("found")
    )
    return scanned.select(
        "doc_id",
        *map(count_findings, BASE_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        count_findings(RANDOM),
    )
