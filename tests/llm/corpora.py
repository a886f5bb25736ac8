"""Builders for small test corpora. All text is synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.actions import local_frame
from footfall.llm.corpus import CORPUS_SCHEMAS
from footfall.sources.extracts import get_extract_path
from tests.builders import make_arrow_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "\ufeff",
    "İ ß Σ K \U0001f41f\u00a0e\u0301\u2028",
    "same",
    "same",
]
# Nonsense words used as placeholders for real insults.
INSULTS = ["grumphwug", "Zyxquurg", "fuphwäck"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build document rows with IDs starting at 0. Every seventh row has a null language, source and length."""
    return [
        (
            doc_id,
            text,
            *((None,) * 3 if doc_id % 7 == 6 else ("en", "web", len(text or ""))),
        )
        for doc_id, text in enumerate(texts)
    ]


def table(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "documents"
) -> DataFrame:
    """Build a DataFrame with the schema of the given corpus table."""
    return local_frame(spark, rows, CORPUS_SCHEMAS[table_name]).repartition(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with IDs starting at 0."""
    return table(spark, make_document_rows(texts))


def with_extra_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in col_names})


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus directory with the given rows. Omitted tables are written empty."""
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            make_arrow_table(rows, schema), get_extract_path(str(output_dir), name)
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a corpus table without using Spark."""
    return pq.read_table(get_extract_path(data_dir, table_name)).to_pylist()


def generate_random_texts(
    seed: int, fragments: Sequence[str], count: int = 300, longest: int = 30
) -> list[str]:
    """Generate ``count`` texts, each a concatenation of up to ``longest`` random fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]


def prose(chance: random.Random, words: int) -> str:
    """Generate text of random pseudo-words with punctuation and line breaks."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeio"]
    parts = ["."]
    for _ in range(words):
        word = "".join(chance.choices(syllables, k=chance.randint(1, 4)))
        (separator,) = chance.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])
        parts += [word.capitalize() if "." in parts[-1] else word, separator]
    return "".join(parts[1:]).strip()


def insulting(chance: random.Random, words: int) -> str:
    """Generate text in which about one word in thirty is an insult."""
    return " ".join(
        f"{prose(chance, 30)} {chance.choice(INSULTS)}" for _ in range(words // 30)
    )


def make_labelled_texts() -> list[tuple[str, int]]:
    """Generate (text, label) pairs. Every fourth text contains insults and has label 1."""
    rng, labels = random.Random(1), [1, 0, 0, 0] * 50
    return [
        ((insulting if label else prose)(rng, rng.randint(60, 400)), label)
        for label in labels
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def tokenize_words(text: str | None) -> list[str]:
    """Split text into ASCII-lowercased tokens of digits, letters and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
