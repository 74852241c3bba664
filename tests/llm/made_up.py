"""Synthetic test documents built entirely from invented words."""

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row hash size slot depth prefix salt node root stays score label key votes order slice start host".split()

_SYLLABLES = {
    "aa": "ka lo mi ru te sa no pi ve du".split(),
    "bb": "zsch örn wüt brau eich kräm ung pfl".split(),
    "cc": "да ли мо ру жи не ко ст".split(),
}


def generate_words(seed: int, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, lang: str = "aa") -> str:
    return " ".join(generate_words(seed, count, lang))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    df = create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return add_conflicting_columns(df).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, duplicates, and empty, blank and very long texts."""
    duplicate_row = (-5, generate_text(905, 40), "aa", "web")
    return [
        (-1, None, "aa", "web"),
        (-2, "", None, None),
        (-3, " \n\t ", "aa", None),
        (-4, generate_text(904, 150_000), "aa", "web"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(906, 40), None, "web"),
    ]


def sample(data_dir: str, table_name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, df.collect()), key=repr)
