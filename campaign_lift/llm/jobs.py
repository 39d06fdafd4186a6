"""Jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from campaign_lift.functions.columns import alias_columns
from campaign_lift.llm import language, secret_scan, urls
from campaign_lift.llm.chat import format_conversations
from campaign_lift.llm.decontamination import flag_contaminated
from campaign_lift.llm.embedding_duplicates import find_embedding_duplicates
from campaign_lift.llm.encoding import WordEncoder, resolve_tokenizer_path
from campaign_lift.llm.frames import fold
from campaign_lift.llm.language_model import score_documents, train_language_model
from campaign_lift.llm.near_duplicates import find_near_duplicate_classes
from campaign_lift.llm.packing import pack_documents
from campaign_lift.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from campaign_lift.llm.toxicity import score_toxicity, train_toxicity_model
from campaign_lift.sources.tables import read_table

TOKENIZER_FILENAME = "word_bpe_49k.json"


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with a few words changed."""
    return flag_contaminated(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, counted by kind and listed as ``kind:start:end``.

    Pattern spans cover the whole match, so an assignment's span starts at the variable name.
    ``base_sha256`` hashes the list without the Markov model detections, so it is stable when the
    models are retrained.
    """
    documents = read_table(spark, data_dir, DOCUMENTS)
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(documents)
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.scan_secrets(documents, model, whole_matches=True).select(
        "doc_id",
        *map(count_secrets, secret_scan.SECRET_PATTERNS),
        *alias_columns(
            base_sha256=sha2(format_spans(pattern_spans), 256),
            spans=format_spans(col("secrets")),
        ),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL. The text model is trained on the documents."""
    model = language.train_text_model(read_table(spark, data_dir, DOCUMENTS))
    return language.identify_language(
        language.extract_page_evidence(read_table(spark, data_dir, PAGES)),
        "page_id",
        model,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position and checksum."""
    encoder = WordEncoder(resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir))
    return pack_documents(
        read_table(spark, data_dir, DOCUMENTS), encoder, with_ids=False
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of near duplicates with the same label, and its connected component."""
    return find_embedding_duplicates(read_table(spark, data_dir, EMBEDDINGS))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labelled_urls: DataFrame,
    rules: Sequence[urls.UrlRule] = (),
) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on the (``url``, ``blocked``) examples."""
    return urls.classify_urls(
        read_table(spark, data_dir, PAGES), urls.train_url_model(labelled_urls), rules
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a recurrent language model trained on the corpus, holding out one seventh."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = fold("doc_id", 7) == 2
    return _with_held_out(
        score_documents(
            documents, train_language_model(documents.filter(~is_held_out))
        ),
        is_held_out,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a third of the documents are held out from training."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = fold("doc_id", 3) == 1
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, LABELS).filter(~is_held_out)
    )
    return _with_held_out(score_toxicity(documents, model), is_held_out)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicate_classes(read_table(spark, data_dir, DOCUMENTS))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text, with the spans included in the loss."""
    return format_conversations(read_table(spark, data_dir, CONVERSATIONS))


def _with_held_out(scores: DataFrame, is_held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )
