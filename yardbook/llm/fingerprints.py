"""Homomorphic multiset fingerprints of a text's paragraphs, from built-in functions alone.

A paragraph is hashed to a wide vector, and a fingerprint is the sum of such vectors modulo 2**32
per lane (Bellare and Micciancio's LtHash). The order of paragraphs therefore does not matter, and
one can be inserted or deleted without the rest of the text. The vectors' entries are small and
centred on zero, so the angle between two fingerprints also estimates how much the texts share.
That makes them a tool against accidents, not against someone who constructs collisions.

A fingerprint is an array of lanes. Everything here is an expression on one row, without a
shuffle, except :func:`combine`, which is a plain sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.llm.corpus import text_or_empty

LANES = 64
LANE_BITS = 32

_MODULUS = 1 << LANE_BITS
_ENTRY_BITS = 12


def split_paragraphs(text: Column | str) -> Column:
    """The lines of a text without surrounding spaces, tabs and returns; blank ones are left out."""
    lines = F.transform(
        F.split(text_or_empty(text), "\n"), lambda s: F.btrim(s, F.lit(" \t\r"))
    )
    return F.array_remove(lines, "")


def _wrap_lanes(lanes: Column) -> Column:
    return F.transform(lanes, lambda lane: lane.bitwiseAND(_MODULUS - 1))


def _update_fingerprint(lanes: Column | str, text: Column | str, sign: int) -> Column:
    def entry(digest: Column, lane: Column) -> Column:
        # Odd, so that only 2**32 copies of a paragraph cancel out.
        return F.shiftright(F.xxhash64(lane, digest), 64 - _ENTRY_BITS).bitwiseOR(1)

    def add(total: Column, digest: Column) -> Column:
        return F.transform(
            total, lambda value, lane: value + sign * entry(digest, lane)
        )

    digests = F.transform(
        split_paragraphs(text), lambda paragraph: F.sha2(paragraph, 256)
    )
    return F.aggregate(digests, lanes, add, _wrap_lanes)


def fingerprint(text: Column | str, lanes: int = LANES) -> Column:
    """The fingerprint of all paragraphs of a text; a repeated paragraph counts each time.

    A null, empty or blank text has all lanes zero.
    """
    return insert(F.array_repeat(F.lit(0).cast("long"), lanes), text)


def insert(lanes: Column | str, text: Column | str) -> Column:
    """The fingerprint after adding the paragraphs of ``text``. A null fingerprint stays null."""
    return _update_fingerprint(lanes, text, 1)


def delete(lanes: Column | str, text: Column | str) -> Column:
    """The fingerprint after taking the paragraphs of ``text`` away."""
    return _update_fingerprint(lanes, text, -1)


def combine_fingerprints(fingerprints: Column | str, lanes: int = LANES) -> Column:
    """An aggregate: the fingerprint of all paragraphs of a group's rows; zero without rows."""
    totals = (
        F.sum(F.get(fingerprints, lane).cast("decimal(20)")) for lane in range(lanes)
    )
    return F.array(*(F.zeroifnull(total % _MODULUS).cast("long") for total in totals))


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """From 0 to 1: an estimate of the cosine between two texts' counts of paragraphs.

    Equal fingerprints give exactly 1, and an empty text against any other gives 0. Otherwise the
    standard error is at most one over the square root of the number of lanes.
    """

    def signed(lane: Column) -> Column:
        return F.shiftright(F.shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS).cast(
            "double"
        )

    def product(a: Column | str, b: Column | str) -> Column:
        terms = F.zip_with(a, b, lambda x, y: signed(x) * signed(y))
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    norms = F.sqrt(product(first, first) * product(second, second))
    cosine = F.greatest(F.try_divide(product(first, second), norms), F.lit(0.0))
    return F.when(F.equal_null(first, second), 1.0).otherwise(
        F.least(cosine, F.lit(1.0))
    )


def to_hex(lanes: Column | str) -> Column:
    """A fingerprint as lower-case text, eight digits per lane."""
    digits = F.transform(lanes, lambda lane: F.lpad(F.hex(lane), LANE_BITS // 4, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(text: Column | str) -> Column:
    """The inverse of :func:`to_hex`."""
    lanes = F.regexp_extract_all(text, F.lit(f".{{{LANE_BITS // 4}}}"), 0)
    return F.transform(lanes, lambda digits: F.conv(digits, 16, 10).cast("long"))
