"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

A block's label depends on its ancestors, its text and its neighbours: a short line between
paragraphs is kept, while a sentence surrounded by links is dropped. Executors parse the labelled
pages and extract features, and the weights are fitted on a bounded sample of those features.
Extraction is a single pass over all pages with no shuffle.
"""

from difflib import SequenceMatcher
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, xxhash64

from foliolake.llm.batches import with_arrow_columns
from foliolake.llm.block_features import extract_block_features
from foliolake.llm.crf import LinearChainCRF, fit_crf
from foliolake.llm.html_blocks import Page, parse_page

BLOCKS_PER_SEQUENCE = 128

_SEQUENCES_TYPE = "array<struct<features: array<string>, is_main: array<boolean>>>"


def fit_extractor(
    labelled_pages: DataFrame, max_sequences: int = 2000
) -> LinearChainCRF:
    """Fit a CRF on pages with ``html`` and ``main_text`` (one block per line) columns.

    Long pages are split into sequences of ``BLOCKS_PER_SEQUENCE`` blocks. At most
    ``max_sequences`` distinct sequences are sampled by hash. A null ``main_text`` marks an
    unlabelled page, and an empty one marks a page with no article. A model fitted without any
    labelled blocks extracts nothing.
    """
    pages = labelled_pages.filter("main_text IS NOT NULL").selectExpr(
        "struct(html, main_text) AS page"
    )
    sample = (
        with_arrow_columns(pages, "page", _label_pages, {"sequences": _SEQUENCES_TYPE})
        .select(inline("sequences"))
        .distinct()
        .orderBy(xxhash64("features", "is_main"))
        .limit(max_sequences)
        .toArrow()
    )
    interned_names: dict[str, str] = {}
    sequences = [
        [
            [interned_names.setdefault(name, name) for name in block.split(" ")]
            for block in blocks.as_py()
        ]
        for blocks in sample["features"]
    ]
    return fit_crf(sequences, sample["is_main"].to_pylist())


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Replace each row's full ``html`` with its main ``text``; other columns pass through.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null pages, empty pages and pages with no article produce an
    empty string. Malformed markup is parsed on a best-effort basis.
    """

    def extract(html: str | None) -> str:
        page = parse_page(html)
        labels = model.decode(map(model.score, extract_block_features(page)))
        return "\n".join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )

    def extract_batch(pages: pa.Array) -> list[list[str]]:
        return [[extract(html) for html in pages.to_pylist()]]

    return with_arrow_columns(pages, "html", extract_batch, {"text": "string"})


def _label_pages(pages: pa.StructArray) -> list[list]:
    sequences = []
    for html, main_text in zip(
        *(column.to_pylist() for column in pages.flatten()), strict=True
    ):
        page = parse_page(html)
        blocks = zip(
            map(" ".join, extract_block_features(page)),
            _align_blocks(page, main_text),
            strict=True,
        )
        sequences.append(
            [tuple(zip(*chunk)) for chunk in batched(blocks, BLOCKS_PER_SEQUENCE)]
        )
    return [sequences]


def _align_blocks(page: Page, main_text: str) -> list[bool]:
    """Flag blocks that align with ``main_text`` lines, resolving duplicates by their neighbours."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(None, [block.text for block in page.blocks], lines)
    is_main = [False] * len(page.blocks)
    for start, _, count in matcher.get_matching_blocks():
        is_main[start : start + count] = [True] * count
    return is_main
