"""Allow or block URLs using explicit rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of host and path. Classification is a
projection and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    when,
)

from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.shipping import (
    broadcast_with_code,
    register_module_by_value,
)
from campaign_lift.llm.expressions import ascii_lower
from campaign_lift.llm.frames import bounded_sample, empty_if_null
from campaign_lift.llm.optimizer import Adam, sigmoid
from campaign_lift.llm.strings import Texts, hashed_ngrams, segment_ids, to_bytes

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_BUCKET_BITS = 18


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format, with one row per URL."""

    size: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.buckets] * self.values, self.size)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights for the 2 ** 18 n-gram buckets, and the intercept."""

    weights: np.ndarray
    intercept: float

    def block_chance(self, hosts: Texts, paths: Texts) -> np.ndarray:
        return sigmoid(
            _extract_features(hosts, paths).times(self.weights) + self.intercept
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 5e-4,
    steps: int = 150,
) -> UrlModel:
    """Fit an L2-regularised model to at most ``max_examples`` distinct rows of (``url``, ``blocked``).

    Class weights are balanced, since the label distribution of a hand-curated table is not representative
    of the web. Rows containing nulls are ignored. With no examples, every URL gets a probability of 0.5.
    """
    examples = (
        labelled_urls.select("url", col("blocked").cast("boolean").cast("int"))
        .dropna()
        .distinct()
    )
    url = col("url")
    table = (
        bounded_sample(examples, max_examples, "url")
        .select("blocked", *alias_columns(host=url_host(url), path=url_path(url)))
        .toArrow()
    )
    features = _extract_features(table["host"], table["path"])
    labels = table["blocked"].to_numpy()
    active_buckets, column_indices = np.unique(features.buckets, return_inverse=True)
    features = features._replace(buckets=column_indices)
    active_weights = np.zeros(len(active_buckets))
    intercept = np.zeros(1)
    sample_weights = 0.5 / np.bincount(labels)[labels]
    optimizer = Adam([active_weights, intercept], rate=0.1)
    for _ in range(steps):
        errors = (
            sigmoid(features.times(active_weights) + intercept) - labels
        ) * sample_weights
        gradient = np.bincount(
            column_indices, errors[features.rows] * features.values, len(active_buckets)
        )
        optimizer.step(
            [gradient + l2_penalty * active_weights, errors.sum(keepdims=True)]
        )
    weights = np.zeros(1 << _BUCKET_BITS)
    weights[active_buckets] = active_weights
    return UrlModel(weights, float(intercept[0]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_chance`` for each (``page_id``, ``url``).

    The longest matching rule applies, with ties broken by list order. If no rule matches, a URL is
    blocked when its probability strictly exceeds the threshold. A null URL, or one without
    ``://``, has an empty host and path and falls back to the model. Long URLs are not truncated,
    duplicate rows and null ids are preserved, empty input gives empty output, and other columns are
    ignored.
    """
    model_broadcast = broadcast_with_code(pages.sparkSession, model)

    @arrow_udf("double")
    def block_chance(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(model_broadcast.value.block_chance(hosts, paths))

    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(*alias_columns(name=lit(rule.name), verdict=lit(rule.verdict))),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )
    verdict = coalesce(
        "fit.verdict", when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    )
    return (
        pages.select(
            "page_id",
            *alias_columns(host=url_host(col("url")), path=url_path(col("url"))),
        )
        .withColumns({"fit": longest_match, "block_chance": block_chance(host, path)})
        .select(
            "page_id",
            host,
            path,
            *alias_columns(rule="fit.name", verdict=verdict),
            "block_chance",
        )
    )


def _extract_features(hosts: Texts, paths: Texts) -> _SparseFeatures:
    """Hash host and path n-grams with separate salts, normalising by length so long paths do not dominate."""
    rows, buckets, values = [], [], []
    for salt, texts in enumerate([hosts, paths]):
        data, text_offsets = to_bytes(pc.ascii_lower(texts))
        for size in _NGRAM_SIZES:
            ngram_buckets, offsets = hashed_ngrams(
                data, text_offsets, size, _BUCKET_BITS, salt
            )
            rows.append(segment_ids(offsets))
            buckets.append(ngram_buckets)
            values.append(np.diff(offsets)[rows[-1]] ** -0.5)
    return _SparseFeatures(len(hosts), *map(np.concatenate, (rows, buckets, values)))
