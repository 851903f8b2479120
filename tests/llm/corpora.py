"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  WORDS\n\n\nand  \n more   ",
    "no\u00a0break\u2003em \u00a0 \x85 next\x1cseparator \x1c zero\x00byte \u2028",
    "ΟΔΟΣ İstanbul Straße ǅ e\u0301 \u0301 K ﬁ ½ ٣",
    "日本語のテキスト 😀😀 👩\u200d👩\u200d👧 \U0001fae8",
    "it's 'tis I'LL we've 12345 3.14 a-b ...!!!",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <b> <",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!! hahahahahahaha",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a seeded sequence of synthetic words in which phrases rarely repeat."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ren",
        "mo",
        "li",
        "sul",
        "ko",
        "vi",
        "non",
        "pé",
        "dur",
        "ush",
        "gri",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    """Return the output of ``generate_words`` as a single space-separated line."""
    return " ".join(generate_words(seed, num_words))


def create_df(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def edge_case_documents() -> list[tuple]:
    """Return edge-case documents, plus a very long one, a duplicate row, and duplicate, null and negative IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, text(0, 200_000)]))
    return [
        *rows,
        rows[4],
        (4, "another text"),
        (None, "no id"),
        (None, None),
        (-5, "a negative id"),
    ]
