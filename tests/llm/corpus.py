"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tickloom.llm.tokenizer import get_tokenizer_path

SYLLABLES = {
    "en": ["th", "ing", "er", "ould", "wh", "ea", "ly", "sh"],
    "de": ["sch", "ung", "ü", "keit", "pf", "ei", "ß", "tz"],
    "ru": ["пр", "ив", "ет", "жи", "ск", "ой", "на", "щ"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  WORDS\n",
    "ÀÉ İstanbul ΟΔΟΣ e\u0301 a\u00a0b \u2028 x\x1cy\x85z",
    "日本語のテキスト 😀 \x00 nul",
    "it's  we'll,\n\n don't<|endoftext|> 12345 !!!",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_text(seed: int, num_words: int = 80, language: str = "en") -> str:
    """Generate sentences of random pseudo-words from the language's syllables."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        words.append(word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8))
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def encode_with_reference_tokenizer(
    name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each text with the `tokenizers` library, without chunking, and append the EOS token id 0."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
