"""Helpers for testing the corpus operators on small synthetic tables with edge-case rows."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import run_sql, get_sample_data_dir

CLASHING_NAMES = """
    words position seed mask context slot bits node content block bucket shard count row score secrets evidence votes
    host path rule verdict declared turns messages parts lot kept class_id vector toxic fit
""".split()
"""Column names that the operators use internally."""

PYTHON_NODE_PATTERN = re.compile("Python|Pandas|Arrow|ExistingRDD")


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame coalesced to three partitions, with extra columns that collide with internal column names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def generate_random_words(seed: int, count: int) -> list[str]:
    """Generate random pseudo-words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(count)
    ]


def query_sample_rows(query: str, scale: str = "sf0.01") -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(query, get_sample_data_dir(scale)).to_pylist()
    ]


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connected_component_ids(ids: np.ndarray, adjacency: np.ndarray) -> list[int]:
    """Return the smallest id in each node's connected component, given a symmetric adjacency matrix with self-loops."""
    while (
        (min_neighbour_ids := np.where(adjacency, ids, ids.max()).min(axis=1)) < ids
    ).any():
        ids = min_neighbour_ids
    return ids.tolist()
