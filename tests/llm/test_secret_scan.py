"""Tests for secret scanning. All keys, passwords and digests are fake test data."""

import base64
import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pytest
from pyspark.sql.functions import inline, lit

from foliolake.llm import queries
from foliolake.llm.secret_scan import (
    RANDOM_KIND,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.builders import values
from tests.llm.texts import EDGE_CASE_TEXTS, documents

FAKE_SECRET = "zQ3xK9pW1mB7vT2cR8nY5jH0"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def found(scanner, text):
    (secrets,) = scanner.scan_all(pa.array([text]))
    return [(secret.kind, text[secret.start : secret.end]) for secret in secrets]


def test_known_secret_formats_match_reference_regexes(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        ": ",
        "AKIA",
        "A1" * 4,
        "0fe" * 4,
        *'=" 😀x',
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)] + [
        "token=token = abcdefg"
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def compute_expected(text):
        spans = sorted(
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        joined_spans = ",".join(span for *_, span in spans)
        counts = (joined_spans.count(kind) for kind, *_ in REFERENCE_PATTERNS)
        return *counts, hashlib.sha256(joined_spans.encode()).hexdigest()

    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:5] for row in rows] == list(map(compute_expected, texts))
    assert all(any(row[column] for row in rows) for column in (1, 2, 3))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f'😀 token = "{"ab12" * 6}"', f"AKIA{'A1' * 8} passwd:hunter22", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = ["assign:2:35,hex:11:35", "access:0:20,assign:21:36", ""]
    assert values(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected_spans)
    ]


@pytest.mark.parametrize("alphabet", [string.ascii_letters, string.ascii_lowercase])
def test_detects_random_keys_without_keywords_with_high_recall(scanner, alphabet):
    rng = random.Random(9)
    keys = ["".join(rng.choices(alphabet + string.digits, k=32)) for _ in range(300)]
    assert (
        sum(found(scanner, f"use {key}, now") == [(RANDOM_KIND, key)] for key in keys)
        >= 285
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "internationalisation Donaudampfschifffahrtsgesellschaft",
        "getElementByIdOrNull XMLHttpRequestUpload2 MAX_RETRY_COUNT_2024 x86_64-linux-gnu-gcc",
        "https://docs.example.org/v2/api/users/12345/settings",
        str(uuid.UUID(int=2**127 // 7)),
        hashlib.sha1(b"x").hexdigest().upper(),
        "sha256-" + base64.b64encode(hashlib.sha256(b"x").digest()).decode(),
        f"checksum: {FAKE_SECRET}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV 4111111111111111222 " + "-" * 40,
    ],
)
def test_words_identifiers_and_digests_are_not_flagged(scanner, harmless):
    assert found(scanner, harmless) == []


def test_random_string_inside_known_format_is_reported_once(scanner):
    assert found(scanner, f"password = '{FAKE_SECRET}' or {FAKE_SECRET}") == [
        ("assign", FAKE_SECRET),
        (RANDOM_KIND, FAKE_SECRET),
    ]


def test_edge_case_and_duplicate_rows_are_fully_scanned(spark, scanner):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]}😀 {FAKE_SECRET}",
        FAKE_SECRET * 20_000,
    ]
    input_df = documents(spark, texts).withColumn("secrets", lit("mine"))
    secrets_df = find_secrets(input_df.union(input_df), scanner)
    assert secrets_df.count() == 2 * len(texts)
    expected_spans = [(0, len(texts[-1]))] * 2 + [
        (texts[-2].index(FAKE_SECRET), len(texts[-2]))
    ] * 2
    assert (
        values(secrets_df.select(inline("secrets")), "start", "end") == expected_spans
    )
    assert find_secrets(input_df.limit(0), scanner).isEmpty()


def test_overlapping_findings_are_redacted_with_single_mask(spark, scanner):
    texts = [
        f'é token="{"ab12" * 8}" and {FAKE_SECRET}',
        FAKE_SECRET,
        "plain",
        "",
        None,
    ]
    redacted = values(
        redact_secrets(documents(spark, texts), scanner, "*"), "doc_id", "text"
    )
    assert redacted == list(enumerate(['é token="*" and *', "*", "plain", "", None]))
