"""Detect and redact credentials using only Spark expressions.

Three regexes match well-known formats. Any other long token is scored by two first-order
character Markov models, one of random strings and one of ordinary identifiers, and is reported if
their log-likelihood ratio favours the first. Scanning is a projection and needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    get,
    greatest,
    initcap,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from campaign_lift.functions.columns import alias_columns
from campaign_lift.llm.expressions import let, prefix_scan, extract_substrings
from campaign_lift.llm.frames import bounded_sample, empty_if_null

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"
"""The kind assigned to spans detected only by the Markov models."""

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(ALPHABET) + 1
_SMOOTHING = 0.1
_UNIFORM_SHARE = 0.05
"""Weight of the uniform distribution mixed into each model, so that one unseen bigram is not decisive."""

# Words that are common in the names of variables, settings and paths.
CODE_WORDS = """
    get set is has create update delete find load save read write parse build make check handle process user account
    customer order item value name type index count size length list map key data file path folder config setting
    option default service manager factory handler controller provider adapter request response client server
    connection session context message event error exception result status state buffer stream queue cache table
    column query schema model view window button layout format version max min total number string object array json
    xml http url api time date start end next previous current public private static abstract internal source target
    input output test example document library package module system network security policy background font image
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random strings versus identifiers, one per character bigram.

    A token is a secret if it has at least ``min_length`` characters and its ratios sum to at least ``min_log_ratio``.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 20
    min_log_ratio: float = 8.0

    def log_ratio(self, token: Column) -> Column:
        lookup_table = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + get(lookup_table, transition),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model on character transition counts from (``sample``, ``is_secret``) rows, ignoring rows with nulls.

    At most two 67 by 67 count tables are collected to the driver. Without samples the model detects nothing.
    """
    transitions = samples.select(
        col("is_secret").cast("boolean"),
        explode(_transition_indices(col("sample"))).alias("step"),
    )
    transition_counts = Counter()
    state_counts = Counter()
    for is_secret, transition, count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        transition_counts[is_secret, transition] = count
        state_counts[is_secret, transition // _NUM_STATES] += count

    def estimate_probability(is_secret: bool, transition: int) -> float:
        smoothed_prob = (transition_counts[is_secret, transition] + _SMOOTHING) / (
            state_counts[is_secret, transition // _NUM_STATES]
            + _SMOOTHING * _NUM_STATES
        )
        return (1 - _UNIFORM_SHARE) * smoothed_prob + _UNIFORM_SHARE / _NUM_STATES

    return RandomnessModel(
        tuple(
            math.log(
                estimate_probability(True, transition)
                / estimate_probability(False, transition)
            )
            for transition in range(_NUM_STATES**2)
        )
    )


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 200, num_digests: int = 2000
) -> DataFrame:
    """Generate synthetic training samples for a corpus that has no hand-labelled ones.

    Secrets are digests in common key encodings. Identifiers join adjacent words using common
    naming conventions; the words come from ``CODE_WORDS`` and at most ``max_documents`` documents,
    so that long words in the corpus's own languages are not flagged as secrets.
    """
    spark = documents.sparkSession
    digest = sha2(col("id").cast("string"), 256)
    base64 = translate(F.base64(unhex(digest)), "=", "")
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    secrets = spark.range(num_digests).select(
        *alias_columns(sample=explode(array(*encodings)), is_secret=lit(True))
    )

    corpus_words = bounded_sample(
        documents.select("doc_id", "text"), max_documents, "doc_id"
    ).select(
        array_distinct(
            regexp_extract_all("text", lit(r"(?<!\S)[a-z]{2,}(?!\S)"), 0)
        ).alias("words")
    )
    hashed_words = transform(
        regexp_extract_all(lit(CODE_WORDS), lit(r"\w+"), 0),
        lambda word: struct(xxhash64("id", word).alias("lot"), word.alias("word")),
    )
    code_words = spark.range(num_digests // 40).select(
        sort_array(hashed_words)["word"].alias("words")
    )
    names = transform(
        "words", lambda word, index: _make_identifier(word, get("words", index + 1))
    )
    identifiers = corpus_words.union(code_words).select(
        *alias_columns(sample=explode(names), is_secret=lit(False))
    )
    return secrets.union(identifiers)


def scan_secrets(
    documents: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``) sorted by start.

    Positions are in code points and ``end`` is exclusive. An assignment's span covers its value, or
    starts at its name with ``whole_matches``; either way the minimum length applies to the value only.
    Spans from different patterns may overlap; a ``random`` span is dropped if one of them covers it.
    Rows are scanned independently, including duplicates and rows with null ids. A null or empty text
    has no secrets, long texts are not truncated, empty input returns no rows, and other columns
    are ignored. Spans with the same start follow the order of ``SECRET_PATTERNS``.
    """
    return documents.select(
        "doc_id", secret_spans(col("text"), model, whole_matches).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with the placeholder, merging overlapping spans.

    All rows and all other columns are preserved, and a null text stays null.
    """
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        starts = concat(spans["start"], array(length(text)))
        gaps = zip_with(
            _running_max_end(spans),
            starts,
            lambda start, end: struct(*alias_columns(start=start, end=end)),
        )
        gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
        return when(
            size(spans) > 0, array_join(extract_substrings(text, gaps), placeholder)
        ).otherwise(text)

    return documents.withColumn("text", let(secret_spans(text, model), redact_spans))


def secret_spans(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return the secret spans of any text column, as described in ``scan_secrets``."""
    text = empty_if_null(text)

    def to_spans(matches: Column, kind: str) -> Column:
        kind_fields = alias_columns(
            rank=lit([*SECRET_PATTERNS, RANDOM_KIND].index(kind)), kind=lit(kind)
        )
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"), *kind_fields, match["end"].alias("end")
            ),
        )

    def find_pattern_spans(kind: str) -> Column:
        pattern, group, min_length = SECRET_PATTERNS[kind]
        matches = _find_match_spans(text, pattern, group, whole_matches)
        return to_spans(
            F.filter(matches, lambda match: length(match["value"]) >= min_length), kind
        )

    def drop_covered_random_spans(spans: Column) -> Column:
        def null_if_redundant(span: Column, prev_max_end: Column) -> Column:
            output_span = struct(
                *alias_columns(kind=span["kind"], start=span["start"], end=span["end"])
            )
            return when(
                (span["kind"] != RANDOM_KIND) | (span["end"] > prev_max_end),
                output_span,
            )

        return array_compact(
            zip_with(spans, _running_max_end(spans), null_if_redundant)
        )

    tokens = _find_match_spans(
        text, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{model.min_length},}}", 0
    )
    random_spans = to_spans(
        F.filter(
            tokens, lambda match: model.log_ratio(match["value"]) >= model.min_log_ratio
        ),
        RANDOM_KIND,
    )
    return let(
        sort_array(concat(*map(find_pattern_spans, SECRET_PATTERNS), random_spans)),
        drop_covered_random_spans,
    )


def _find_match_spans(
    text: Column, pattern: str, group: int, whole_matches: bool = False
) -> Column:
    """Return the ``start``, ``end`` and ``value`` of a capture group for each leftmost, non-overlapping match.

    The group must end where the match ends. With ``whole_matches``, ``start`` is the start of the full match.
    """

    def build_span(capture: Column, end: Column) -> Column:
        return struct(
            *alias_columns(
                start=end - length(capture["spanned"]), end=end, value=capture["value"]
            )
        )

    def add_positions(values: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0) if group else values
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        captures = arrays_zip(
            *alias_columns(value=values, spanned=matches if whole_matches else values)
        )
        return when(size(values) > 0, zip_with(captures, ends, build_span)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), group), add_positions)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``end`` before each span and after the last, starting from 0."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _transition_indices(token: Column) -> Column:
    """Return the index of each character transition. State 0 is the start or a character outside ``ALPHABET``."""
    states = transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character)
    )
    return let(
        states,
        lambda path: transform(
            path,
            lambda state, index: coalesce(get(path, index - 1), lit(0)) * _NUM_STATES
            + state,
        ),
    )


def _make_identifier(first: Column, second: Column) -> Column:
    """Join two words using a naming convention selected by their hash."""
    hash_bucket = pmod(F.hash(first, second), lit(2100))
    styles = [
        concat(first, second),
        concat(first, initcap(second)),
        concat(initcap(first), initcap(second)),
        concat_ws("_", first, second),
        upper(concat_ws("_", first, second)),
        concat_ws("-", first, second),
        concat_ws("/", first, second),
        concat_ws("/", first, initcap(second)),
        concat_ws("-", initcap(first), initcap(second)),
        concat_ws("_", first, hash_bucket.cast("string"), second),
        concat(first, (hash_bucket % 100).cast("string"), initcap(second)),
    ]
    return elt(hash_bucket % len(styles) + 1, *styles)
