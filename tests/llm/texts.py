"""Builders for small text DataFrames. All words and languages are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
SYLLABLES = {
    "north": "sk vor ung ald rik hej storm fj ord gr und".split(),
    "south": "la mi to za ción que ne ri sol pa dí".split(),
    "east": "жи ко ва ль ный при ст ро ду ще".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "!?",
    "😀 é 中文",
    "x" * 20_000,
    "many words here " * 40_000,
]

# Column names the operators use internally, including case variants and names that need quoting.
CLASHING_COLUMNS = (
    "word bits key_0 text_key locator digest first rejected _rejected node group size bucket"
    " Score seeds count kept start a.b _metadata"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, "south")
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with sequential document IDs starting at 0."""
    return make_df(spark, TEXT_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def assert_columns_preserved(output_df: DataFrame, input_df: DataFrame) -> None:
    assert output_df.dtypes == input_df.dtypes
    assert {row[-len(CLASHING_COLUMNS) :] for row in output_df.collect()} == {
        tuple(f"my {n}" for n in CLASHING_COLUMNS)
    }
