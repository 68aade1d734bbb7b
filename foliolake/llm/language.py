"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary, which is simply sample text in that language.
A document is compressed with each dictionary, and the smallest output determines its language. If
the runner-up is too close, the text is rejected as mixed-language or in an unknown language.
"""

import string
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from foliolake.llm.batches import with_arrow_columns
from foliolake.llm.selection import unique_column_name

UNDETERMINED = "und"
LANGUAGE_SCHEMA = {
    "lang_pred": "string",
    "score": "double",
    "margin": "double",
    "rejected": "boolean",
}

_LETTER = regex.compile(r"\p{L}")
# Digits and symbols look alike in all languages, and would only dilute the margin.
_IGNORED_BYTES = (string.digits + string.punctuation).replace("'", "").encode()
# Short substrings distinguish languages, so use the smallest available match length.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "window_log": 18,
    "hash_log": 16,
    "chain_log": 16,
    "write_content_size": False,
}
# Compress chunks independently so that a long text does not act as its own dictionary.
_CHUNK_BYTES = 512
# Zstandard leaves a block uncompressed unless it saves enough bytes, so short texts would tie in
# all languages. Padding each chunk with spaces provides that saving equally for every language.
_PADDING_TEMPLATE = b" %b" + b" " * 32
_EXCERPT_CHARS = 2048
# Sizes are rounded to whole bytes, so a one-byte margin is not significant.
_MIN_MARGIN_BYTES = 2
# The margin over the runner-up, in bytes, that gives a score of 0.5.
_EVEN_ODDS_BYTES = 4


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries and the minimum relative margin over the runner-up."""

    dictionaries: dict[str, bytes]
    min_margin: float = 0.01

    def classify(self, texts: pa.Array) -> list[np.ndarray]:
        """Classify a batch of texts, returning one array per ``LANGUAGE_SCHEMA`` column."""
        normalised = _normalise_texts(texts)
        has_letters = np.array(
            [bool(_LETTER.search(text or "")) for text in texts.to_pylist()]
        )
        if not self.dictionaries:
            zeros = np.zeros(len(texts))
            return [np.full(len(texts), UNDETERMINED), zeros, zeros, ~has_letters]

        languages = sorted(self.dictionaries)
        # A single language has no runner-up, so use an empty dictionary as the baseline.
        samples = [self.dictionaries[name] for name in languages] + [b""] * (
            len(languages) == 1
        )
        sizes = np.array(
            [_compressed_sizes(normalised, sample) for sample in samples], float
        )
        best_idx = sizes[: len(languages)].argmin(axis=0)
        text_idx = np.arange(len(texts))
        best_size = sizes[best_idx, text_idx]
        sizes[best_idx, text_idx] = np.inf
        runner_up_size = sizes.min(axis=0)
        margin_bytes = np.maximum(runner_up_size - best_size, 0) * has_letters
        margin = margin_bytes / np.maximum(runner_up_size, 1)
        return [
            np.where(has_letters, np.array(languages, object)[best_idx], UNDETERMINED),
            margin_bytes / (margin_bytes + _EVEN_ODDS_BYTES),
            margin,
            (margin_bytes < _MIN_MARGIN_BYTES) | (margin < self.min_margin),
        ]


def fit_language_model(
    documents: DataFrame,
    excerpts_per_language: int = 256,
    dictionary_bytes: int = 1 << 16,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    The sample is bounded: per language, it takes an excerpt from the middle of at most
    ``excerpts_per_language`` distinct texts. Sampling is hash-based, so it is independent of row
    order, ids and duplicates. Lines repeated in the sample are dropped as boilerplate. More than
    ``max_languages`` labels raise ``ValueError``, since the model is shipped to every task.
    """
    start = greatest(floor((length("text") - _EXCERPT_CHARS) / 2), lit(0)) + 1
    excerpts = (
        documents.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            xxhash64("text").alias("draw"),
            substring("text", start.cast("int"), _EXCERPT_CHARS).alias("excerpt"),
        )
        .groupBy("lang", pmod("draw", lit(excerpts_per_language)).alias("slot"))
        .agg(min_by("excerpt", "draw").alias("excerpt"))
        .orderBy("lang", "slot")
        .limit(max_languages * excerpts_per_language + 1)
        .toArrow()
    )
    languages = excerpts["lang"].to_pylist()
    if len(set(languages)) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages"
        )

    excerpt_lines = [
        text.splitlines() for text in _normalise_texts(excerpts["excerpt"])
    ]
    line_counts = Counter(line for lines in excerpt_lines for line in lines)
    content = defaultdict(list)
    boilerplate = defaultdict(list)
    for language, lines in zip(languages, excerpt_lines, strict=True):
        for line in lines:
            (content if line_counts[line] == 1 else boilerplate)[language].extend(
                line.split()
            )
    samples = {
        name: b" ".join(content[name] or boilerplate[name])
        for name in sorted(set(languages))
    }
    return LanguageModel(
        {name: sample[:dictionary_bytes] for name, sample in samples.items()}
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full ``text``, replacing only that column with the ``LANGUAGE_SCHEMA`` columns.

    ``lang_pred`` is the top prediction even if the row is ``rejected``; ties are broken by language
    name. ``score`` rises from 0 towards 1 with the bytes saved over the runner-up, and ``margin``
    is the relative saving. Null texts and texts without letters are ``und`` and rejected. A model
    with no languages labels every text ``und``, but does not reject those that contain letters.
    """
    return with_arrow_columns(documents, "text", model.classify, LANGUAGE_SCHEMA)


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all input columns."""
    rejected_col = unique_column_name(documents, "rejected")
    classified = with_arrow_columns(
        documents,
        "text",
        lambda texts: model.classify(texts)[-1:],
        {rejected_col: "boolean"},
        True,
    )
    return classified.filter(~col(rejected_col)).drop(rejected_col)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    lower = pc.utf8_lower(texts.cast(pa.string()).fill_null("")).cast(pa.binary())
    return [
        text.translate(None, _IGNORED_BYTES).replace(b"  ", b" ")
        for text in lower.to_pylist()
    ]


def _compressed_sizes(texts: list[bytes], sample: bytes) -> list[int]:
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress

    def get_compressed_size(text: bytes) -> int:
        chunks = (
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        return sum(len(compress(_PADDING_TEMPLATE % chunk)) for chunk in chunks)

    return list(map(get_compressed_size, texts))
