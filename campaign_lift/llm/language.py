"""Identify languages by combining evidence from the text, markup and URL.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host, domain, suffix)

The first factor comes from byte trigram models. The other two are estimated from the input table
by grouped aggregation: the accuracy of each declared language, and the language distribution of the
other texts on the same host, smoothed towards the domain, suffix and global distributions.
The text likelihood dominates for long texts; short texts depend more on the other factors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType

from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.shipping import (
    broadcast_with_code,
    register_module_by_value,
)
from campaign_lift.llm.expressions import let
from campaign_lift.llm.frames import IdSet, bounded_sample, empty_if_null
from campaign_lift.llm.strings import (
    hashed_ngrams,
    letter_mask,
    segment_sums,
    split_batches,
    to_bytes,
)
from campaign_lift.llm.urls import url_host
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize

register_module_by_value(__name__)

UNDETERMINED = "und"
"""Language code for text that has no letters or matches none of the model's languages."""

# Predominant language of each country-code top-level domain.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}

MAX_LANGUAGES = 256
"""Limits the size of the broadcast model, which takes half a megabyte per language."""

_BUCKET_BITS = 16
_NGRAM_SIZE = 3
_UNSEEN_SHARE = 0.02
_SUFFIX_ODDS = 10.0
_DECLARED_LANGUAGE_RELIABILITY = 0.9
_ASCII_DIGITS = range(ord("0"), ord("9") + 1)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against a uniform background, per language and trigram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood ratios (background first) and its number of letter bytes.

        Every byte appears in three trigrams, so the sums are divided by three.
        """
        buckets, offsets, letter_counts = _extract_trigrams(texts)
        scores = [
            segment_sums(log_ratios[buckets], offsets) / _NGRAM_SIZE
            for log_ratios in self.log_ratios
        ]
        return np.column_stack([np.zeros(len(texts)), *scores]), letter_counts


def train_text_model(
    labelled_documents: DataFrame, max_examples: int = 20_000
) -> TextModel:
    """Train a trigram model per ``lang`` on at most ``max_examples`` rows of (``doc_id``, ``text``, ``lang``).

    Rows whose label is not a language tag are ignored. With no examples, the model has no languages.
    """
    examples = labelled_documents.select(
        "doc_id", "text", _primary_subtag(col("lang")).alias("lang")
    )
    examples = examples.filter(col("lang") != UNDETERMINED)
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"the examples name over {MAX_LANGUAGES} languages; filter out the wrong labels"
        )
    sampled_ids = IdSet(
        bounded_sample(examples.select("doc_id"), max_examples, "doc_id"), "doc_id"
    )
    counts = (
        sampled_ids.keep(examples)
        .mapInArrow(_count_trigrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        counts["lang"].to_numpy(), return_inverse=True
    )
    count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS))
    count_matrix[language_indices, counts["bucket"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    return TextModel(
        tuple(languages),
        np.log(
            (1 - _UNSEEN_SHARE) * count_matrix / count_matrix.mean(1)[:, None]
            + _UNSEEN_SHARE
        ),
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract the visible text, declared language and host from raw (``page_id``, ``url``, ``html``) rows."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    declared = regexp_extract(
        "html", r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""", 1
    )
    host = regexp_replace(url_host(col("url")), r"^.*@|\.?(:\d*)?$", "")
    return pages.select(
        "page_id",
        *alias_columns(
            text=regexp_replace("html", markup_pattern, " "),
            declared=declared,
            host=host,
        ),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Select evidence columns from documents, using ``lang`` as the declared language and ``source`` as the host."""
    return documents.select(
        "doc_id", "text", *alias_columns(declared="lang", host="source")
    )


def identify_language(
    evidence: DataFrame,
    id_column: str,
    model: TextModel,
    min_confidence: float = 0.65,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict the ``language`` and posterior ``confidence`` for each (id, ``text``, ``declared``, ``host``) row.

    ``text_language`` is the prediction from the text alone, and ``accepted`` is true when one of the
    model's languages reaches ``min_confidence``. Each level of the host hierarchy contributes
    ``smoothing`` pseudo-counts to its child and excludes that child's texts from its own counts, so
    no text reinforces its own prediction.

    Null or invalid declarations are ignored, and all null or empty hosts are treated as one host.
    Text that is null or has no letters is undetermined with confidence 1. Long texts are not
    truncated. Ties resolve to undetermined, then alphabetically. Duplicate rows and rows with null
    ids each get a result. Empty input returns no rows, and extra columns are ignored.
    """
    languages = [UNDETERMINED, *model.languages]
    scored = materialize(_score_text_evidence(evidence, id_column, model))
    vote_sums = array(*[F.sum(col("votes")[i]) for i in range(len(languages))])
    confusion = {
        declared: np.array(sums)
        for declared, sums in scored.groupBy("declared").agg(vote_sums).collect()
    }
    global_counts = sum(confusion.values(), np.ones(len(languages)))

    domain = substring_index("host", ".", -2)
    suffix = regexp_extract("host", r"\.([^.]+)$", 1)
    hosts = materialize(
        scored.groupBy("host", *alias_columns(domain=domain, suffix=suffix)).agg(
            vote_sums.alias("votes")
        )
    )
    for level in ("domain", "suffix"):
        hosts = materialize(
            salted_join(
                hosts,
                hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes")),
                [level],
            )
        )
    prior = _suffix_prior(languages, global_counts / global_counts.sum())
    prior = _smoothed_group_prior("suffix_votes", "domain_votes", prior, smoothing)
    prior = _smoothed_group_prior("domain_votes", "votes", prior, smoothing)
    hosts = hosts.select("host", *alias_columns(host_votes="votes", prior=prior))

    prior = _smoothed_group_prior("host_votes", "votes", col("prior"), smoothing)
    context_probs = zip_with(
        prior,
        _declaration_likelihood(confusion, len(languages), smoothing),
        lambda a, b: a * b,
    )
    posterior = _softmax(
        zip_with(
            "evidence", context_probs, lambda text_score, prob: text_score + log(prob)
        )
    )
    with_posterior = salted_join(scored, hosts, ["host"]).withColumn(
        "posterior", posterior
    )

    def predict_language(scores_column: str) -> Column:
        top_language = get(
            lit(languages),
            (array_position(scores_column, array_max(scores_column)) - 1).cast("int"),
        )
        return when(col("letters") > 0, top_language).otherwise(UNDETERMINED)

    confidence = when(col("letters") > 0, array_max("posterior")).otherwise(1.0)
    return with_posterior.select(
        id_column,
        *alias_columns(
            language=predict_language("posterior"),
            confidence=confidence,
            text_language=predict_language("evidence"),
        ),
    ).withColumn(
        "accepted",
        (col("language") != UNDETERMINED) & (col("confidence") >= min_confidence),
    )


def filter_by_language(
    documents: DataFrame, model: TextModel, languages: Sequence[str] | None = None
) -> DataFrame:
    """Keep the documents accepted as one of ``languages``, preserving all columns.

    Defaults to all of the model's languages. If a row is rejected, every row with its id is dropped.
    """
    predictions = identify_language(
        extract_document_evidence(documents), "doc_id", model
    )
    is_allowed = col("accepted") & col("language").isin(
        *(model.languages if languages is None else languages)
    )
    return IdSet(predictions.filter(~is_allowed), "doc_id").remove(documents)


def _primary_subtag(label: Column) -> Column:
    """Extract the primary language subtag (``pt`` from ``pt-BR``), or null if the label is not a language tag."""
    return nullif(
        regexp_extract(lower(label), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1), lit("")
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return trigram buckets, offsets and letter counts, using lower-cased letters with one space around each word."""
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        empty, pc.utf8_lower(texts).fill_null(""), empty, pa.scalar(" ", texts.type)
    )
    data, offsets = to_bytes(padded)
    is_letter = letter_mask(data) & (
        (data < _ASCII_DIGITS.start) | (data >= _ASCII_DIGITS.stop)
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    letter_counts = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return (
        *hashed_ngrams(
            (data * is_letter)[keep_mask], offsets, _NGRAM_SIZE, _BUCKET_BITS
        ),
        letter_counts,
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in split_batches(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            buckets = _extract_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )[0]
            counts[language] = counts.get(language, 0) + np.bincount(
                buckets, minlength=1 << _BUCKET_BITS
            )
    for language, bucket_counts in counts.items():
        seen_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen_buckets)),
                "bucket": seen_buckets,
                "count": bucket_counts[seen_buckets],
            }
        )


def _score_text_evidence(
    evidence: DataFrame, id_column: str, model: TextModel
) -> DataFrame:
    """Replace the text with its log-likelihood ratios and the soft counts (``votes``) used in aggregations.

    ``declared`` becomes a language index: 0 if the model does not support it, null if missing or invalid.
    """
    broadcast_model = broadcast_with_code(evidence.sparkSession, model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores, letter_counts = broadcast_model.value.evidence(batch["text"])
            row_scores = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * scores.shape[1], scores.ravel()
            )
            yield batch.drop_columns("text").append_column(
                "evidence", row_scores
            ).append_column("letters", letter_counts)

    model_languages = lit(list(model.languages)).cast("array<string>")
    declared_index = array_position(model_languages, _primary_subtag(col("declared")))
    inputs = evidence.select(
        id_column,
        *alias_columns(declared=declared_index, host=lower(empty_if_null("host"))),
        "text",
    )
    schema = (
        inputs.drop("text")
        .schema.add("evidence", ArrayType(DoubleType()))
        .add("letters", LongType())
    )
    votes = transform(
        _softmax(col("evidence")), lambda prob: prob * (col("letters") > 0).cast("int")
    )
    return inputs.mapInArrow(score_batches, schema).withColumn("votes", votes)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda value: exp(value - max_logit)),
        )

    return _normalize(let(logits, exponentiate))


def _smoothed_group_prior(
    group_votes: str, own_votes: str, parent_prior: Column, smoothing: float
) -> Column:
    """Estimate a group's leave-one-out language distribution, with a Dirichlet prior centred on ``parent_prior``."""
    other_votes = zip_with(
        group_votes, own_votes, lambda group, own: greatest(group - own, lit(0.0))
    )
    return _normalize(
        zip_with(
            other_votes, parent_prior, lambda votes, prob: votes + smoothing * prob
        )
    )


def _suffix_prior(languages: list[str], global_prior: np.ndarray) -> Column:
    """Reweight the global language distribution towards the language of the country-code suffix."""
    weights = []
    for language, prob in zip(languages, global_prior.tolist(), strict=True):
        suffixes = [
            suffix
            for suffix, suffix_language in SUFFIX_LANGUAGES.items()
            if suffix_language == language
        ]
        weights.append(
            when(col("suffix").isin(suffixes), prob * _SUFFIX_ODDS).otherwise(prob)
        )
    return _normalize(array(*weights))


def _declaration_likelihood(
    confusion: dict[int | None, np.ndarray], num_languages: int, smoothing: float
) -> Column:
    """Return P(declared | language) for each language, given the row's declaration."""
    counts = smoothing * (
        _DECLARED_LANGUAGE_RELIABILITY * np.eye(num_languages)
        + (1 - _DECLARED_LANGUAGE_RELIABILITY) / num_languages
    )
    counts += np.stack(
        [
            confusion.get(declared, np.zeros(num_languages))
            for declared in range(num_languages)
        ]
    )
    likelihoods = lit((counts / counts.sum(0)).tolist())
    return coalesce(
        get(likelihoods, col("declared").cast("int")),
        array_repeat(lit(1.0), num_languages),
    )
