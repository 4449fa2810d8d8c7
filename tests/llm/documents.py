"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "One two THREE",
    "one  two\nthree ",
    "  leading and trailing   ",
    "ÉCOLE école İstanbul ΟΔΟΣ é ́x",
    "no break   wide　 　space \u0085 next\x1c \x1f unit",
    "isn't it 's  12345 3.14\r\n\r\n done;\r",
    "日本語のテキスト 🙂🙂 \U0010ffff � \x00 nul",
    "marks ▁ and▁▁ <s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    " " * 70 + "x" + "=" * 300 + "a" * 500,
]
LONG_TEXT = " ".join(f"word{i % 977} Thing" for i in range(35_000))

# The edge-case texts, plus a very long text, a duplicate row, a duplicate id and null ids.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
    (50, "a row that comes twice"),
    (50, "a row that comes twice"),
    (51, "one text of a repeated id"),
    (51, "another under that very same number"),
    (None, "a text that lacks an id"),
    (None, "ONE TWO three"),
    (-(2**63), "the least id there is"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "tag kept row _row _key _word _bits _suspect length start size rank ids fingerprint n_tokens score host language"
).split()


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a documents DataFrame with a few partitions and extra columns that collide with internal names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "th er an in on ed st ing ly ble",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
