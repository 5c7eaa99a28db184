# All credentials in this file are fake test values.
import base64
import hashlib
import math
import random
import re
from itertools import pairwise
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyspark
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, collect_dicts, load, collect_sorted_tuples
from yardbook.llm.batches import flatten_bytes
from yardbook.llm.false_discoveries import P_VALUE_THRESHOLDS, choose_p_value_threshold
from yardbook.llm.randomness import (
    ENCODINGS,
    LETTERS_BY_FREQUENCY,
    infer_encodings,
    randomness_p_values,
)
from yardbook.llm.secret_scan import (
    SecretScanner,
    calibrate_scanner,
    query_secret_spans,
    redact_documents,
)

TRICKY_TEXTS = (
    "🙂 PassWord : 'abcdefgh' token=short apikey\"=\"a.b-c_d+e/f=",
    "token=secret = abcdefghijkl",
    "ſecret=abcdefghijkl toKen=abcdefghijkl",
    f"AKIA{'A' * 11} AKIA{'B' * 12} secret=AKIA{'0' * 40}",
    f"{'a' * 31} {'b' * 32}G{'c' * 33}",
)


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) > 7]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    return sorted(spans, key=lambda span: span[1])


def run_randomness_tests(tokens, encoding):
    return randomness_p_values(*flatten_bytes(pa.array(tokens)), encoding)


def plain_encoding(token):
    for name, classes in ENCODINGS.items():
        if set(token) <= set("".join(classes)):
            token_classes = [
                chars
                for c in token[1:]
                for chars in classes
                if c in chars and c.isalnum()
            ]
            return (
                name if sum(a != b for a, b in pairwise(token_classes)) >= 2 else None
            )
    return None


def reference_randomness_tests(token, encoding):
    """Run five textbook randomness tests on a token and combine the p-values with Fisher's method."""
    classes = ENCODINGS[encoding]
    normal_sf = lambda z: math.erfc(z / 2**0.5) / 2
    alphabet, n = "".join(classes), len(token)
    class_probs = [len(chars) / len(alphabet) for chars in classes]
    token_classes = [next(chars for chars in classes if c in chars) for c in token]

    def chi_squared(cells):
        expected = [n * len(cell) / len(alphabet) for cell in cells]
        observed = [sum(c in cell for c in token) for cell in cells]
        statistic = sum((o - e) ** 2 / e for o, e in zip(observed, expected))
        k = len(cells) - 1
        return normal_sf(
            ((statistic / k) ** (1 / 3) - 1 + 2 / (9 * k)) / (2 / (9 * k)) ** 0.5
        )

    def frequency_rank(c):
        return (
            26
            if c.isdigit()
            else LETTERS_BY_FREQUENCY.index(c.lower()) if c.isalpha() else 0
        )

    class_ranks = [
        np.array([frequency_rank(c) for c in chars]) for chars in token_classes
    ]
    rank_z = sum(
        ranks.mean() - frequency_rank(c) for ranks, c in zip(class_ranks, token)
    )
    rank_z /= sum(ranks.var() for ranks in class_ranks) ** 0.5
    s2, s3 = (sum(prob**power for prob in class_probs) for power in (2, 3))
    runs_z = sum(a != b for a, b in pairwise(token_classes)) - (n - 1) * (1 - s2)
    runs_z /= ((n - 1) * s2 * (1 - s2) + 2 * (n - 2) * (s3 - s2**2)) ** 0.5
    indices = np.arange(len(alphabet))
    standardized = [(alphabet.index(c) - indices.mean()) / indices.std() for c in token]
    serial_z = sum(a * b for a, b in pairwise(standardized)) / (n - 1) ** 0.5
    p_values = chi_squared(alphabet), chi_squared(classes), normal_sf(rank_z)
    product = (
        math.prod([*p_values, 2 * normal_sf(abs(runs_z)), 2 * normal_sf(abs(serial_z))])
        + 1e-300
    )
    return product * sum(
        (-math.log(product)) ** k / math.factorial(k) for k in range(5)
    )


def random_keys(count, length, encoding="base62", seed=7):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))
        for _ in range(count)
    ]


def detect_random_tokens(spark, texts):
    df = documents(spark, enumerate(texts))
    rows = collect_dicts(df.select("text", calibrate_scanner(df).find().alias("found")))
    spans = ((row["text"], span) for row in rows for span in row["found"])
    return {
        text[span["start"] : span["end"]]
        for text, span in spans
        if span["kind"] == "random"
    }


def test_query_base_spans_match_reference_and_appear_in_output(spark, tmp_path):
    texts = [row["text"] for row in load(data_dir("sf0.01"), "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        *TRICKY_TEXTS,
        f"{random_text(random.Random(1), 200_000)} passwd=12345678",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_dicts(query_secret_spans(spark, str(tmp_path)))

    assert len(rows) == len(texts)
    for row in rows:
        spans = base_spans(texts[row["doc_id"]] or "")
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    df = documents(spark, [(0, f"🙂 Token = '{'0f' * 16}' {'b' * 32}api_key:aaaaaaaa")])
    scanner = SecretScanner({})
    spans, redacted = df.select(scanner.find(), scanner.redact()).first()
    assert spans == [
        ("assign", 2, 43),
        ("hex", 11, 43),
        ("hex", 45, 78),
        ("assign", 77, 93),
    ]
    assert redacted == "🙂 Token = '[SECRET]' [SECRET]pi_key:[SECRET]"


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_p_values_of_random_tokens_are_approximately_uniform(encoding):
    rng = random.Random(1)
    alphabet = "".join(ENCODINGS[encoding])
    p = run_randomness_tests(
        ["".join(rng.choices(alphabet, k=32)) for _ in range(800)], encoding
    )
    assert (p < 0.001).mean() < 0.015 and 0.42 < (p > 0.5).mean() < 0.62


@pytest.mark.parametrize(
    "token", ["a1" * 16, "0123456789abcdef" * 2, "aaaaaaaaaaaa1aaaaaaaaaaa", "A1b" * 10]
)
def test_patterned_tokens_fail_randomness_tests(token):
    assert run_randomness_tests([token], plain_encoding(token))[0] < 0.001


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_vectorized_encodings_and_p_values_match_scalar_reference(encoding):
    tokens = [
        key for length in (8, 13, 40, 300) for key in random_keys(50, length, encoding)
    ]
    inferred = infer_encodings(*flatten_bytes(pa.array([*tokens, "a+b-c1", "Wordy"])))
    assert [[*ENCODINGS, None][n] for n in inferred] == [
        *map(plain_encoding, tokens),
        None,
        None,
    ]
    tokens = list(filter(plain_encoding, tokens))
    expected = [reference_randomness_tests(token, encoding) for token in tokens]
    assert run_randomness_tests(tokens, encoding) == pytest.approx(expected, rel=1e-6)


def test_random_spans_are_outermost_tokens_meeting_threshold(monkeypatch):
    monkeypatch.setattr(SecretScanner, "_cut_off", lambda *_: 0.05)
    rng = random.Random(5)
    parts = [
        *random_keys(60, 9),
        *"+/-_ é🙂" * 8,
        "getElementName",
        "words",
        "12345678",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(300)]
    for text, actual in zip(texts, SecretScanner({})._spans(pa.array(texts))):
        patterns = (
            f"[A-Za-z0-9{extra_chars}]{{8,}}" for extra_chars in ("", "+/", "_-")
        )
        matches = (m for pattern in patterns for m in re.finditer(pattern, text))
        candidates = ((m, plain_encoding(m[0])) for m in matches)
        spans = {
            m.span()
            for m, encoding in candidates
            if encoding and reference_randomness_tests(m[0], encoding) >= 0.05
        }
        outermost = (
            s
            for s in spans
            if not any(o[0] <= s[0] < s[1] <= o[1] for o in spans - {s})
        )
        assert actual == [("random", *span) for span in sorted(outermost)]


def test_stratum_with_many_hard_negatives_gets_stricter_threshold_or_is_disabled():
    def compute_threshold(n_random, n_non_random, mean_z):
        pass_rates = [
            NormalDist(mean_z, 1.3).cdf(-NormalDist().inv_cdf(p))
            for p in P_VALUE_THRESHOLDS
        ]
        counts = n_random * np.diff(
            [0, *P_VALUE_THRESHOLDS, 1]
        ) - n_non_random * np.diff([1, *pass_rates, 0])
        return choose_p_value_threshold(counts.round(), 4, 0.05)

    # With these hard negatives, the true false discovery rate is 4.6% at 0.1 and 12% at 0.03.
    assert (compute_threshold(1000, 0, 4), compute_threshold(1000, 2400, 4)) == (
        P_VALUE_THRESHOLDS[0],
        0.1,
    )
    assert compute_threshold(0, 2400, 2) == compute_threshold(20, 2400, 2) == math.inf
    prior_thresholds = [
        choose_p_value_threshold([0] * (len(P_VALUE_THRESHOLDS) + 1), mean_z, 0.05)
        for mean_z in range(2, 10)
    ]
    assert (
        prior_thresholds == sorted(prior_thresholds, reverse=True)
        and prior_thresholds[0] == math.inf > 0.001 > prior_thresholds[-1]
    )


@pytest.mark.parametrize(
    ("length", "least"), [(10, 10), (12, 18), (15, 18), (16, 18), (40, 18)]
)
def test_detects_keys_of_varying_length_in_small_corpus(spark, length, least):
    keys = random_keys(20, length)
    assert (
        len(
            detect_random_tokens(spark, [f"use {key} here" for key in keys]) & set(keys)
        )
        >= least
    )


def test_false_discovery_rate_on_source_code_stays_near_target(spark):
    code = [path.read_text() for path in Path(pyspark.__file__).parent.glob("ml/*.py")]
    assert len(detect_random_tokens(spark, code)) <= 2
    keys = random_keys(40, 15) + random_keys(40, 24, seed=8)
    detected = detect_random_tokens(
        spark, code + [f"client = connect('{key}')" for key in keys]
    )
    assert len(detected - set(keys)) <= 0.05 * len(detected)
    # Short keys share a stratum with ten times as many identifiers, so FDR control lowers recall.
    assert len(detected & set(keys[:40])) > 20 and len(detected & set(keys[40:])) >= 38


def test_distinguishes_random_tokens_from_identifiers(spark):
    rng = random.Random(2)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    parts = "Get Set Element Index Buffer Reader Factory Handler Value Stream Count Name".split()
    identifiers = ["".join(rng.choices(parts, k=6)) for _ in range(2000)]
    df = documents(
        spark, enumerate(f"use {token} here" for token in keys + identifiers)
    )
    detected = collect_sorted_tuples(
        df.filter(calibrate_scanner(df).find().cast("string") != "[]"), "doc_id"
    )
    true_positives = sum(doc_id < len(keys) for (doc_id,) in detected)
    assert true_positives >= 0.9 * len(keys) and true_positives >= 0.85 * len(detected)


@pytest.mark.parametrize(
    "template, encoding, lengths",
    [
        ("{}", "base62", range(16, 20)),
        ("{}", "base62", range(12, 16)),
        ("sk_live_{}+A", "base64", [30]),
        ("/api-v1/{}/items", "base62", [24]),
    ],
)
def test_detects_short_and_embedded_keys(spark, template, encoding, lengths):
    rng = random.Random(4)
    alphabet = "".join(ENCODINGS[encoding])
    keys = ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(200)]
    df = documents(spark, enumerate(map(template.format, keys)))
    rows = collect_dicts(
        df.select("doc_id", calibrate_scanner(df).find().alias("found"))
    )
    start = template.index("{")
    covered = [
        any(
            s["start"] <= start and s["end"] >= start + len(keys[r["doc_id"]])
            for s in r["found"]
        )
        for r in rows
    ]
    assert np.mean(covered) >= 0.95


def test_short_identifiers_and_paths_are_not_redacted(spark):
    parts = "Get Set Index Buffer Reader Value Stream Count Name File Path Node".split()
    identifiers = [a.lower() + b for a in parts for b in parts] + [
        f"user{n}" for n in range(1000, 1200)
    ]
    texts = [
        *identifiers,
        "iPhone12",
        "McDonald",
        "2024-01-15",
        "well-known",
        "/api-v1/users/list_all",
    ]
    df = documents(spark, enumerate(texts))
    redacted_df = redact_documents(df, calibrate_scanner(df))
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(texts)
    )


def test_redaction_changes_only_secrets(spark):
    key = base64.b64encode(random.Random(3).randbytes(18)).decode()
    secret_text = f"é token = \"{'0f' * 20}\" and {key}."
    df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, secret_text), (None, secret_text)]
    )
    untrained = calibrate_scanner(df.limit(0))
    assert redact_documents(df, untrained).dtypes == df.dtypes
    df = df.selectExpr("*", "length(text) AS n_chars")
    redacted = collect_sorted_tuples(
        redact_documents(df, untrained), "doc_id", "text", "n_chars"
    )
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, 'é token = "[SECRET]" and [SECRET].')] * 2,
    ]
    assert redacted == [
        (i, text, None if text is None else len(text)) for i, text in expected
    ]
