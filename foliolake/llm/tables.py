"""Schemas and readers for the corpus tables, each stored as ``NAME.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from foliolake.schemas import Schema
from foliolake.sources import filesystem
from foliolake.sources.inputs import read_parquet

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BENCHMARK_ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}
PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
CONVERSATION_TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


@dataclass(frozen=True)
class Corpus:
    """Lazy readers for the corpus tables, each with an explicit schema."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Plain-text documents with their declared language and source."""
        return self._read("documents", DOCUMENT_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) labels for a subset of the documents."""
        return self._read("labels", LABEL_SCHEMA)

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items, which training data must not contain."""
        return self._read("benchmark", BENCHMARK_ITEM_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        """Raw web pages."""
        return self._read("pages", PAGE_SCHEMA)

    @property
    def conversations(self) -> DataFrame:
        """Chats, one row per turn."""
        return self._read("conversations", CONVERSATION_TURN_SCHEMA)

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return filesystem.join(self.folder, f"{name}.parquet")

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return read_parquet(self.spark, self.path(name), schema)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, used only for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
