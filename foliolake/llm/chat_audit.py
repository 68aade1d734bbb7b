"""Compute digests of formatted conversations for reconciliation against their sources."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    size,
    transform,
)

from foliolake.llm.chat_template import Template, extract_masked_texts
from foliolake.schemas import to_ddl

DIGEST_SCHEMA = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}


def compute_conversation_digests(
    df: DataFrame, template: Template = Template()
) -> DataFrame:
    """Return one ``DIGEST_SCHEMA`` row per conversation, using only formatted text and loss spans.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the concatenated, unescaped texts selected by the loss mask. Digests are order-dependent,
    so parts are sorted by Spark and streamed rather than collected in memory.
    """
    turns = template.read_turns(col("text"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts_df = df.withColumn("turns", turns).select(
        col("conv_id").cast("bigint"),
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        array_join(extract_masked_texts(col("text"), col("loss_spans")), "").alias(
            "trained"
        ),
        length("text").alias("length"),
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.drop("part").mapInArrow(_digest_batches, to_ddl(DIGEST_SCHEMA))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: dtype.replace("bigint", "int64")
            for name, dtype in DIGEST_SCHEMA.items()
        }
    )
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 4096):
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = total_chars = 0
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["trained"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["trained"])
        total_chars += part["length"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        total_chars,
    )
