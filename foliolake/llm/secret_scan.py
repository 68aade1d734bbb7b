"""Detect credentials in text using regex patterns and the characters-per-token ratio.

A tokenizer trained on natural text yields three or more characters per token for words and names,
but just over one for random strings. Long runs of key-like characters are therefore tokenized and
reported if the ratio is low. Benign random strings, such as digests and UUIDs, and word-based
identifiers are excluded first. Three regex patterns also detect known credential formats.
"""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from foliolake.llm.batches import with_arrow_columns
from foliolake.llm.vocabularies import read_vocabulary

SECRETS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, chars_per_token: double,"
    " match_start: bigint>>"
)
RANDOM_KIND = "random"

# Known formats: kind -> (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Strings that may tokenize poorly but are not credentials.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      [-+/_]* (0x)? [0-9a-fA-F]+ ([-+/_]+ [0-9a-fA-F]+)* [-+/_]*  # hex digests, UUIDs, numbers
    | (md5|sha1|sha224|sha256|sha384|sha512) [-_] .*              # digests that name their hash
    | [0-7] [0-9A-HJKMNP-TV-Z]{25}                                # ULIDs
    | Qm [1-9A-HJ-NP-Za-km-z]{44} | baf [a-z2-7]{56}              # IPFS content identifiers
    | [A-Z]{2} [0-9]{2} [A-Z]{0,4} [0-9]{10,30}                   # IBANs
    """,
    re.VERBOSE,
)
_DIGEST_LABEL = re.compile(
    r"""(?i:md5|sha-?\d+|checksum|digest|etag|\bh1)["']? *[:=] *["']?$"""
)
# An identifier or path segment: a word, camelCase words or a hex number, plus any trailing digits.
_NAME_PART = re.compile(
    r"([a-z]*+([A-Z]{1,5}[a-z]{2,}+)*+|[A-Z]++)\d*+|[0-9a-f]++|[0-9A-F]++"
)
# The regex that tiktoken's byte-level vocabularies use to split text before BPE merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer strings are tokenized in chunks of this size.
_CHUNK_CHARS = 1024


class Secret(NamedTuple):
    """A detected secret, with zero-based code point offsets and an exclusive end.

    ``start`` is the offset of the secret value. For assignments, ``match_start`` points to the
    preceding keyword.
    """

    kind: str
    start: int
    end: int
    chars_per_token: float
    match_start: int


class SecretScanner:
    """Detects known credential formats and random-looking strings.

    A string looks random if it has at least ``min_length`` characters and fewer than ``max_ratio``
    characters per token. ``path`` points to a tiktoken rank file.
    """

    def __init__(
        self, path: str | None = None, min_length: int = 16, max_ratio: float = 1.8
    ):
        self._ranks = read_vocabulary(path, "byte_bpe_50k.tiktoken")
        self._encoding: tiktoken.Encoding | None = None
        self._run = f"{_KEY_CHARACTER}{{{min_length},}}={{0,2}}"
        self._max_ratio = max_ratio

    def scan_all(self, texts: pa.Array) -> list[list[Secret]]:
        """Return each text's findings. A vectorized regex prefilter skips most full scans."""
        prefilter_pattern = "|".join(
            [self._run, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
        )
        texts = texts.cast(pa.string())
        texts_with_flags = zip(
            texts,
            pc.match_substring_regex(texts, prefilter_pattern).to_pylist(),
            strict=True,
        )
        return [
            self.scan(text.as_py()) if is_candidate else []
            for text, is_candidate in texts_with_flags
        ]

    def scan(self, text: str) -> list[Secret]:
        """Return findings sorted by start, then kind (``SECRET_PATTERNS`` order, random last)."""
        findings = [
            Secret(kind, *match.span(1), self._ratio(match[1]), match.start())
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        is_covered = bytearray(len(text))
        for secret in findings:
            is_covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
        findings += (
            candidate
            for candidate in self._random(text)
            if 0 in is_covered[candidate.start : candidate.end]
        )
        return sorted(findings, key=lambda secret: secret.start)

    def _random(self, text: str) -> Iterator[Secret]:
        for match in re.finditer(self._run, text):
            candidate, start = match[0], match.start()
            is_identifier = all(
                map(_NAME_PART.fullmatch, re.split("[-+/_=]", candidate))
            )
            is_digest = _DIGEST_LABEL.search(text, max(0, start - 20), start)
            if not (
                is_identifier or is_digest or _ALLOWLIST_PATTERN.fullmatch(candidate)
            ):
                if (ratio := self._ratio(candidate)) < self._max_ratio:
                    yield Secret(RANDOM_KIND, start, match.end(), ratio, start)

    def _ratio(self, text: str) -> float:
        if self._encoding is None:
            pairs = map(bytes.split, self._ranks.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
            self._encoding = tiktoken.Encoding(
                "secrets",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        chunks = (text[i : i + _CHUNK_CHARS] for i in range(0, len(text), _CHUNK_CHARS))
        return len(text) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Scan the full ``text`` and replace it with a ``secrets`` array; other columns pass through.

    Each pattern yields its own leftmost non-overlapping matches, so different kinds may overlap.
    Random strings are added unless those matches fully cover them. Null or empty text has no
    secrets.
    """
    output_schema = {"secrets": SECRETS_TYPE}
    return with_arrow_columns(
        documents, "text", lambda texts: [scanner.scan_all(texts)], output_schema
    )


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with one ``mask``, preserving nulls."""

    def redact(texts: pa.Array) -> list[list[str | None]]:
        findings = zip(texts.to_pylist(), scanner.scan_all(texts), strict=True)
        return [
            [
                text and mask.join(_iter_non_secret_segments(text, secrets))
                for text, secrets in findings
            ]
        ]

    return with_arrow_columns(documents, "text", redact, {"text": "string"})


def _iter_non_secret_segments(text: str, secrets: list[Secret]) -> Iterator[str]:
    covered_end = None
    for secret in secrets:
        if covered_end is None or secret.start > covered_end:
            yield text[covered_end : secret.start]
        covered_end = max(covered_end or 0, secret.end)
    yield text[covered_end:]
