"""Helpers that build synthetic texts and the edge-case inputs every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, table
from tillscope.llm.tables import CORPUS_SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row_key set_id tokens words size copies col count spans start end route runs seed at score keep
    lot shard block task rank payload content original conversation place part ordinal origin
""".split()

_SYLLABLES = "ba ko ri tun mel sa vo ne li dor fa gu pe win".split()
_STOP_WORDS = "the of and a to in is it".split()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    words = [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        for word in generate_words(rng, n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for replacement in generate_words(rng, n_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns that conflict with internal names."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def write_corpus(data_dir, **tables) -> str:
    for name, rows in tables.items():
        schema = StructType.fromDDL(CORPUS_SCHEMAS[name])
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)
