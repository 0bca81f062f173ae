"""Small synthetic corpora, with the edge cases that every operator must handle."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree\nfour",
    "Été ÉTÉ İstanbul ß ﬁn é no break \x00 \x1c\x85 漢字 🙂🙂",
    "it's <|endoftext|> and <|ENDOFTEXT|>, 3.14... I'LL   stop.  ",
]

# Names that the operators use for their own intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "id",
    "row",
    "block",
    "size",
    "group",
    "range",
    "count",
    "label",
    "score",
    "component",
    "length",
)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).coalesce(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with extra columns to expose column name collisions."""
    return add_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES})


def with_edge_case_rows(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign ids to `texts` and the edge cases, then append a duplicate of the first row and a row with a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[0])]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text from random synthetic words mixed with an occasional stop word."""

    def generate_word() -> str:
        word_id = rng.randrange(vocab_size)
        return (
            "the"
            if rng.random() < 0.2
            else "w" + "".join(string.ascii_lowercase[int(d)] for d in str(word_id))
        )

    return " ".join(generate_word() for _ in range(num_words))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def get_tokenizer_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the tokenizer files.")
    return Path(os.environ["TOKENIZER_DIR"], name)


def capture_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
