"""Turn raw documents into packed training sequences.

Each stage reads the Parquet output of the previous stage, so losing an executor only requires
retrying the running tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from campaign_lift.llm.decontamination import drop_contaminated
from campaign_lift.llm.encoding import WordEncoder, resolve_tokenizer_path
from campaign_lift.llm.jobs import TOKENIZER_FILENAME
from campaign_lift.llm.language import filter_by_language, train_text_model
from campaign_lift.llm.near_duplicates import drop_near_duplicates
from campaign_lift.llm.packing import pack_documents
from campaign_lift.llm.secret_scan import (
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from campaign_lift.llm.tables import BENCHMARK, DOCUMENTS
from campaign_lift.sources.tables import conform_to_schema, read_table
from campaign_lift.sources.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the corpus's ``lang`` column.

    Texts that are null, empty, without letters or in an unknown language are dropped. A null ``lang``
    or ``source`` is treated as missing evidence. If a row is dropped, so are all rows with the same id.
    """
    docs = conform_to_schema(docs, DOCUMENTS)
    return filter_by_language(docs, train_text_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster and one copy of any repeated row.

    Null and empty texts count as duplicates of each other. Rows with a null id are kept.
    """
    return drop_near_duplicates(conform_to_schema(docs, DOCUMENTS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Null and empty texts are kept. If a row is dropped, so are all rows with the same id.
    """
    return drop_contaminated(
        conform_to_schema(docs, DOCUMENTS), read_table(spark, sf_dir, BENCHMARK)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    docs = conform_to_schema(docs, DOCUMENTS)
    return redact_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    ).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into sequences of 2,048 tokens. Null texts are treated as empty."""
    return pack_documents(
        conform_to_schema(docs, DOCUMENTS),
        WordEncoder(resolve_tokenizer_path(TOKENIZER_FILENAME)),
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]
"""Every stage reads full texts, ignores columns outside the document schema, and returns no rows for empty input."""


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed output."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
