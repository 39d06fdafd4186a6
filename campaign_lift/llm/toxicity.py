"""Score text toxicity by matching clauses against a weighted finite-state grammar.

A lexicon tags the words, and the composed transducers give each clause a weight: the product of
its factors, such as insult, targeted and negated. A text's score is ``1 - exp(-sum of weights)``,
the probability that at least one clause is toxic. Training on labels extends the lexicon and tunes
the factor weights. Scoring depends only on the text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, log

from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.shipping import (
    broadcast_with_code,
    register_module_by_value,
)
from campaign_lift.llm.frames import bounded_sample
from campaign_lift.llm.optimizer import Adam
from campaign_lift.llm.strings import (
    Words,
    classify_bytes,
    segment_ids,
    plain_words,
    split_batches,
)
from campaign_lift.llm.transducers import Factor, Grammar, Tag, build_abuse_grammar
from campaign_lift.sources.workspace import materialize

register_module_by_value(__name__)

# Built-in lexicon for English, German, French and Spanish, available without training.
DEFAULT_WORDS_BY_TAG = {
    Tag.INSULT: """asshole bastard cretin dumbass idiot idiots imbecile jerk moron morons scumbag
        arschloch dummkopf trottel vollidiot abruti connard crétin imbécile estúpido gilipollas idiota imbécil""",
    Tag.RUDE: "dumb filthy fool garbage pig ugly useless blöd dumm schwein bête nul cerdo tonto",
    Tag.VIOLENCE: """beat hurt kill murder punch shoot stab strangle erschießen töten umbringen verprügeln
        frapper tabasser tuer apuñalar golpear matar matarte""",
    Tag.INTENT: "going gonna ll shall should wanna want will werde werden allons vais veux quiero vamos voy",
    Tag.TARGET: "you your yourself her him them dich dir euch toi tu vous eres tú usted ustedes",
    Tag.NEGATION: """ain aren cannot didn doesn don isn never not wasn weren won wouldn
        kein keine nicht nie niemals jamais pas jamás no nunca""",
    Tag.REPORT: """alleged called claimed quoted reported said says shouted told wrote nannte sagte schrieb
        disait dit écrit traité dijo escribió llamó""",
}
DEFAULT_FACTOR_WEIGHTS = {
    Factor.INSULT: 0.7,
    Factor.RUDE: 0.35,
    Factor.THREAT: 0.7,
    Factor.TARGETED: 4.0,
    Factor.NEGATED: 0.1,
    Factor.REPORTED: 0.15,
}

_STEM_LENGTH = 4
_RUDE_PRECISION, _INSULT_PRECISION = 0.8, 0.98
_MIN_ASSOCIATION_SCORE = 9.0
_CLAUSE_END_TABLE = bytes(byte in b".!?;\n" for byte in range(256))
_NUM_FACTOR_COMBINATIONS = 1 << len(Factor)
_FACTOR_INDICATORS = np.array(
    [
        [mask & factor > 0 for factor in Factor]
        for mask in range(_NUM_FACTOR_COMBINATIONS)
    ],
    float,
)


def _default_lexicon() -> dict[str, int]:
    return {
        word: tag.value
        for tag, words in DEFAULT_WORDS_BY_TAG.items()
        for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A term-to-tag lexicon, weights in ``Factor`` order, and the background weight of non-abusive text.

    A term is either a word or a stem: its first four letters followed by ``*``.
    """

    lexicon: Mapping[str, int] = field(default_factory=_default_lexicon)
    factors: tuple[float, ...] = tuple(
        DEFAULT_FACTOR_WEIGHTS[factor] for factor in Factor
    )
    background: float = 0.01

    def scores(self, clause_counts: np.ndarray) -> np.ndarray:
        """Compute each text's score from its clause counts per factor combination."""
        return -np.expm1(
            -self.background
            - clause_counts @ np.exp(_FACTOR_INDICATORS @ np.log(self.factors))
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Learn lexicon terms and factor weights from at most ``max_examples`` rows of (``doc_id``, ``toxic``).

    The limit also bounds the broadcast labels and the counts collected to the driver for fitting.
    Labels containing nulls are ignored, and conflicting labels resolve to toxic. Texts are deduplicated.
    Returns the default model if there are no labels.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("long").alias("toxic")
    ).dropna()
    examples = materialize(
        documents.select("doc_id", "text")
        .join(broadcast(bounded_sample(valid_labels, max_examples, "doc_id")), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    candidates = _find_candidate_terms(examples, max_terms)
    learned_lexicon = {
        term: candidates[term].value
        for term in _drop_spurious_terms(examples, list(candidates))
    }
    return _fit_factors(examples, ToxicityModel(learned_lexicon | _default_lexicon()))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), the ``predicted`` label and ``n_clauses`` for each row.

    Clauses end at ``.``, ``!``, ``?``, ``;`` and line breaks. Scores at or above the threshold are
    toxic. Null or empty text gets the background score, and long text is not truncated.
    Duplicate rows and null ids are preserved, empty input gives empty output, and other columns are
    ignored.
    """
    model_broadcast = broadcast_with_code(
        documents.sparkSession, (model, build_abuse_grammar())
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model, grammar = model_broadcast.value
        for batch in split_batches(batches):
            counts = match_clauses(batch["text"], local_model.lexicon, grammar)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": local_model.scores(counts),
                    "n_clauses": counts.sum(axis=1),
                }
            )

    return (
        documents.select(col("doc_id").cast("long"), "text")
        .mapInArrow(score_batches, "doc_id long, score double, n_clauses long")
        .select(
            "doc_id",
            "score",
            (col("score") >= threshold).cast("int").alias("predicted"),
            "n_clauses",
        )
    )


def match_clauses(
    texts: pa.Array, lexicon: Mapping[str, int], grammar: Grammar
) -> np.ndarray:
    """Count the abusive clauses in each text by factor combination."""
    words = plain_words(texts)
    tags = np.array([*lexicon.values(), Tag.PLAIN.value])[
        _lookup_term_indices(words, list(lexicon))
    ]
    clause_starts = np.searchsorted(
        words.starts, np.flatnonzero(classify_bytes(words.data, _CLAUSE_END_TABLE))
    )
    bounds = np.union1d(words.offsets, clause_starts)
    # Skip clauses without a trigger word, since no transducer can mark them as abusive.
    triggers = np.flatnonzero(tags & (Tag.INSULT | Tag.RUDE | Tag.VIOLENCE).value)
    clause_indices = np.unique(np.searchsorted(bounds, triggers, "right") - 1)
    masks = np.array(
        [
            grammar.factors(tags[bounds[i] : bounds[i + 1]].tolist())
            for i in clause_indices
        ],
        int,
    )
    counts = np.zeros((len(texts), _NUM_FACTOR_COMBINATIONS), np.int64)
    np.add.at(
        counts,
        (np.searchsorted(words.offsets, bounds[clause_indices], "right") - 1, masks),
        masks > 0,
    )
    return counts


def _extract_stems(words: pa.Array) -> pa.Array:
    """Return each word's stem, or null if the word has at most ``_STEM_LENGTH`` characters."""
    stems = pc.utf8_replace_slice(words, _STEM_LENGTH, np.iinfo(np.int32).max, "*")
    return pc.if_else(pc.greater(pc.utf8_length(words), _STEM_LENGTH), stems, None)


def _lookup_term_indices(words: Words, terms: list[str]) -> np.ndarray:
    """Return each word's index in ``terms``, falling back to its stem's index, then to ``len(terms)``."""
    encoded = words.strings().dictionary_encode()
    vocab = pa.array(terms, pa.large_string())
    indices = pc.coalesce(
        pc.index_in(encoded.dictionary, vocab),
        pc.index_in(_extract_stems(encoded.dictionary), vocab),
    )
    return indices.fill_null(len(terms)).to_numpy()[encoded.indices.to_numpy()]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's total and toxic document frequencies. A stem sums the counts of its words."""
    for batch in split_batches(batches, 4 << 20):
        words = plain_words(batch["text"])
        encoded = words.strings().dictionary_encode()
        pairs = pc.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(batch)
            + segment_ids(words.offsets)
        )
        word_idx, doc_idx = np.divmod(pairs.to_numpy(), len(batch))
        counts = {
            "uses": np.bincount(word_idx),
            "toxic": np.bincount(word_idx, batch["toxic"].to_numpy()[doc_idx]).astype(
                int
            ),
        }
        tables = [
            pa.table({"term": terms, **counts})
            for terms in (encoded.dictionary, _extract_stems(encoded.dictionary))
        ]
        sums = pa.concat_tables(tables).drop_null().group_by("term", use_threads=False)
        sums = sums.aggregate([("uses", "sum"), ("toxic", "sum")])
        columns = {
            "term": sums["term"].cast(pa.string()),
            "uses": sums["uses_sum"],
            "toxic": sums["toxic_sum"],
        }
        yield from pa.table(columns).to_batches()


def _find_candidate_terms(examples: DataFrame, max_terms: int) -> dict[str, Tag]:
    """Find terms significantly associated with toxic texts, ordered by descending toxic count.

    A term is tagged as an insult if its precision reaches ``_INSULT_PRECISION``, and as rude otherwise.
    """
    base_rate = examples.agg(
        (count_if(col("toxic") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    precision = col("toxic") / col("uses")
    candidates = (
        examples.mapInArrow(_count_terms, "term string, uses long, toxic long")
        .groupBy("term")
        .agg(*alias_columns(uses=F.sum("uses"), toxic=F.sum("toxic")))
        .filter(
            (precision >= _RUDE_PRECISION)
            & (col("toxic") * log(precision / base_rate) >= _MIN_ASSOCIATION_SCORE)
        )
    )
    top_terms = candidates.orderBy(desc("toxic"), "term").limit(max_terms).collect()
    return {
        term: Tag.INSULT if n_toxic >= _INSULT_PRECISION * n_total else Tag.RUDE
        for term, n_total, n_toxic in top_terms
    }


def _drop_spurious_terms(examples: DataFrame, candidates: list[str]) -> list[str]:
    """Drop a term if at most half of the texts in which it is the top-ranked candidate are toxic.

    Benign words in a frequently copied toxic text also correlate with toxicity, but only alongside its insults.
    """

    def find_top_candidate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = plain_words(batch["text"])
            ranks = np.full(len(batch), len(candidates))
            np.minimum.at(
                ranks,
                segment_ids(words.offsets),
                _lookup_term_indices(words, candidates).astype(ranks.dtype),
            )
            yield pa.record_batch({"best": ranks, "toxic": batch["toxic"]})

    toxic_rates = dict(
        examples.mapInArrow(find_top_candidate, "best long, toxic long")
        .groupBy("best")
        .avg("toxic")
        .collect()
    )
    return [
        term for rank, term in enumerate(candidates) if toxic_rates.get(rank, 1.0) > 0.5
    ]


def _fit_factors(
    examples: DataFrame, model: ToxicityModel, steps: int = 400
) -> ToxicityModel:
    """Fit the weights by MAP estimation, with a unit-variance normal prior on each log weight."""
    grammar_broadcast = broadcast_with_code(
        examples.sparkSession, (model.lexicon, build_abuse_grammar())
    )

    def count_clauses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts = match_clauses(batch["text"], *grammar_broadcast.value)
            count_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * _NUM_FACTOR_COMBINATIONS, counts.ravel()
            )
            yield pa.record_batch({"clauses": count_lists, "toxic": batch["toxic"]})

    features = examples.mapInArrow(count_clauses, "clauses array<long>, toxic long")
    grouped = features.groupBy("clauses", "toxic").count().toArrow()
    clause_counts = (
        pc.list_flatten(grouped["clauses"])
        .to_numpy()
        .reshape(-1, _NUM_FACTOR_COMBINATIONS)
        .astype(float)
    )
    labels = grouped["toxic"].to_numpy()
    text_counts = grouped["count"].to_numpy()
    prior_mean = np.log([model.background, *model.factors])
    log_weights = prior_mean.copy()
    optimizer = Adam([log_weights], rate=0.05)
    for _ in range(steps):
        background = np.exp(log_weights[0])
        weights = np.exp(_FACTOR_INDICATORS @ log_weights[1:])
        group_grads = text_counts * (
            1 + labels / np.expm1(-background - clause_counts @ weights)
        )
        gradient = np.append(
            group_grads.sum() * background,
            (group_grads @ clause_counts * weights) @ _FACTOR_INDICATORS,
        )
        optimizer.step([gradient + log_weights - prior_mean])
    return replace(
        model,
        background=float(np.exp(log_weights[0])),
        factors=tuple(np.exp(log_weights[1:]).tolist()),
    )
