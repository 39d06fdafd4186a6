"""Score whole documents with a gated recurrent language model trained on the corpus.

Spark computes exact word counts. The network predicts the most frequent words plus one rare-word
token, whose probability is split by those counts, so the score is the probability of the exact text.

Training runs for one epoch, split into a few rounds of increasing size. In each round, every shard
trains its own copy of the network, and the copies are averaged by tree reduction. Shard assignment
and ordering are derived from row hashes, so partitioning and task retries do not change the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from campaign_lift.functions.arithmetic import zero_if_null
from campaign_lift.functions.columns import alias_columns
from campaign_lift.functions.shipping import (
    broadcast_with_code,
    register_module_by_value,
)
from campaign_lift.llm.recurrent import (
    END,
    Network,
    log_likelihoods,
    train,
    init_unigram_network,
)
from campaign_lift.llm.strings import (
    Texts,
    segment_sums,
    split_batches,
    spaced_words,
    unpack_segments,
)
from campaign_lift.operators.skew import salted_join
from campaign_lift.sources.workspace import materialize

register_module_by_value(__name__)

RARE, FIRST_WORD = 1, 2

_BATCH_BYTES = 16 << 20
_MAX_COMMON_WORD_BYTES = 64
_MODELS_PER_MERGE = 16
_SAMPLING_SLOTS = 1 << 20
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training schedule.

    Attributes:
        classes: Number of token classes. The vocabulary size is the square of this value.
        hidden: Size of the hidden state and the embeddings.
        window: Number of steps for truncated backpropagation through time.
        rounds: Cumulative fraction of the documents processed after each round.
        shard_tokens: Approximate number of training tokens per task.
        updates: Number of gradient steps per shard.
        common_words: Number of most frequent words to broadcast. Counts for the rest are joined.
    """

    classes: int = 32
    hidden: int = 16
    window: int = 16
    rounds: tuple[float, ...] = (1 / 32, 1 / 4, 1.0)
    shard_tokens: int = 600_000
    updates: int = 150
    rate: float = 0.004
    common_words: int = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the materialized training ``word_counts`` and the broadcast ``common`` words."""

    word_counts: DataFrame
    common: Broadcast[pa.Table]
    network: Network
    documents: int
    words: int
    distinct_words: int


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on all (``doc_id``, ``text``) rows, including duplicates.

    Text is split on ASCII whitespace, with A to Z lower-cased. Null text is treated as empty.
    """
    texts = documents.select(xxhash64("doc_id", "text").alias("lot"), "text")
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_words, num_distinct_words = word_counts.agg(
        zero_if_null(F.sum("count")), count("*")
    ).first()
    short_words = word_counts.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    common_words = (
        short_words.orderBy(desc("count"), "word").limit(config.common_words).toArrow()
    )

    num_documents = texts.count()
    vocab_counts = common_words["count"].to_numpy()[: config.classes**2 - FIRST_WORD]
    counts = np.zeros(config.classes**2)
    counts[END], counts[RARE], counts[FIRST_WORD : FIRST_WORD + len(vocab_counts)] = (
        num_documents,
        num_words - vocab_counts.sum(),
        vocab_counts,
    )
    network = init_unigram_network(counts.reshape(config.classes, -1), config.hidden)
    vocab = pa.array(
        common_words["word"][: len(vocab_counts)].to_pylist(), pa.large_string()
    )

    sample_key = pmod("lot", lit(_SAMPLING_SLOTS)) / _SAMPLING_SLOTS
    for low, high in pairwise([0, *config.rounds]):
        num_shards = (
            int((high - low) * (num_words + num_documents)) // config.shard_tokens + 1
        )
        network = _train_round(
            texts.filter((sample_key >= low) & (sample_key < high)),
            network,
            vocab,
            num_shards,
            config,
        )
    broadcast_words = broadcast_with_code(documents.sparkSession, common_words)
    return LanguageModel(
        word_counts,
        broadcast_words,
        network,
        num_documents,
        num_words,
        num_distinct_words,
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's log10 probability under the network (``score``) and a unigram baseline (``base_score``).

    ``n_tokens`` counts the words plus one end token, and ``n_known`` counts those seen among the
    ``train_tokens``. The baseline uses add-one smoothing, with all unseen words sharing one entry.

    Null or empty text is scored as just the end token. Long texts are not truncated, and the hidden
    state is carried throughout. Duplicate rows and rows with null ids each get a result, and extra
    columns are ignored. Word frequency ties are broken by byte order. Empty input returns no rows,
    and a model trained on no data still produces scores.
    """
    broadcast_words = model.common
    broadcast_network = broadcast_with_code(documents.sparkSession, model.network)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            yield _score_batch(batch, broadcast_words.value, broadcast_network.value)

    schema = """doc_id long, words long, known long, rare long, log_counts double, rare_log_counts double,
        network double, uncommon array<string>"""
    scored = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, schema
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    uncommon_stats = (
        salted_join(
            scored.select("row", explode("uncommon").alias("word")),
            model.word_counts,
            ["word"],
        )
        .groupBy("row")
        .agg(
            *alias_columns(
                joined_known=count("*"), joined_logs=F.sum(log10(col("count") + 1))
            )
        )
    )

    vocab_counts = broadcast_words.value["count"].to_numpy()[
        : len(model.network.embeddings) - FIRST_WORD
    ]
    end_is_known = int(model.documents > 0)
    train_tokens = model.words + model.documents
    smoothed_total = train_tokens + model.distinct_words + end_is_known + 1
    smoothed_rare_total = (
        model.words
        - int(vocab_counts.sum())
        + model.distinct_words
        - len(vocab_counts)
        + 1
    )
    n_tokens = col("words") + 1
    uncommon_log_counts = zero_if_null("joined_logs")
    log_counts = (
        col("log_counts") + uncommon_log_counts + math.log10(model.documents + 1)
    )
    rare_log_prob = (
        col("rare_log_counts")
        + uncommon_log_counts
        - col("rare") * math.log10(smoothed_rare_total)
    )
    return scored.join(uncommon_stats, "row", "left").select(
        "doc_id",
        *alias_columns(
            n_tokens=n_tokens,
            n_known=col("known") + zero_if_null("joined_known") + end_is_known,
            train_tokens=lit(train_tokens).cast("long"),
            base_score=log_counts - n_tokens * math.log10(smoothed_total),
            score=col("network") + rare_log_prob,
        ),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        counts = pc.value_counts(spaced_words(batch["text"]).strings())
        yield pa.record_batch(counts.flatten(), names=_WORD_COUNTS_SCHEMA.names).cast(
            _WORD_COUNTS_SCHEMA
        )


def _lookup_word_ranks(
    texts: Texts, vocab: Texts
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's index in ``vocab`` (-1 if missing), the per-text offsets, and the words."""
    words = spaced_words(texts)
    strings = words.strings()
    return (
        pc.index_in(strings, vocab.cast(strings.type)).fill_null(-1).to_numpy(),
        words.offsets,
        strings,
    )


def _ranks_to_tokens(
    ranks: np.ndarray, offsets: np.ndarray, network: Network
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids with an end token after each text, and a mask of words outside the network's vocabulary."""
    is_rare = (ranks < 0) | (ranks >= len(network.embeddings) - FIRST_WORD)
    return (
        np.insert(np.where(is_rare, RARE, ranks + FIRST_WORD), offsets[1:], END),
        is_rare,
    )


def _train_round(
    texts: DataFrame,
    network: Network,
    vocab: pa.Array,
    num_shards: int,
    config: TrainingConfig,
) -> Network:
    broadcast_network = broadcast_with_code(texts.sparkSession, network)

    def train_shard(shard: pa.Table) -> pa.Table:
        ranks, offsets, _ = _lookup_word_ranks(shard.sort_by("lot")["text"], vocab)
        tokens = _ranks_to_tokens(ranks, offsets, broadcast_network.value)[0]
        trained = train(
            broadcast_network.value, tokens, config.window, config.updates, config.rate
        )
        return _model_row(shard["shard"][0].as_py(), len(tokens), trained.flatten())

    schema = "shard long, parent long, tokens long, parameters binary"
    shard_id = pmod(xxhash64("lot"), lit(num_shards))
    models = (
        texts.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(train_shard, schema)
    )
    while num_shards > 1:
        models = models.groupBy("parent").applyInArrow(_average_models, schema)
        num_shards = -(-num_shards // _MODELS_PER_MERGE)
    merged = models.collect()
    return (
        network.like(np.frombuffer(merged[0].parameters, np.float32))
        if merged
        else network
    )


def _model_row(shard_id: int, num_tokens: int, parameters: np.ndarray) -> pa.Table:
    serialized = parameters.astype(np.float32).tobytes()
    return pa.table(
        {
            "shard": [shard_id],
            "parent": [shard_id // _MODELS_PER_MERGE],
            "tokens": [num_tokens],
            "parameters": [serialized],
        }
    )


def _average_models(models: pa.Table) -> pa.Table:
    """Average the model parameters, weighted by each model's training token count."""
    models = models.sort_by("shard")
    token_counts = models["tokens"].to_numpy()
    parameters = unpack_segments(models["parameters"], np.float32)[0].reshape(
        len(models), -1
    )
    return _model_row(
        models["parent"][0].as_py(),
        int(token_counts.sum()),
        token_counts / token_counts.sum() @ parameters,
    )


def _score_batch(
    batch: pa.RecordBatch, common_words: pa.Table, network: Network
) -> pa.RecordBatch:
    """Compute partial scores from the common words, and list the ``uncommon`` words whose counts need a join."""
    ranks, offsets, words = _lookup_word_ranks(batch["text"], common_words["word"])
    tokens, is_rare = _ranks_to_tokens(ranks, offsets, network)
    log_counts = np.log10(np.append(common_words["count"].to_numpy(), 0) + 1)[ranks]
    uncommon_indices = np.flatnonzero(ranks < 0)
    uncommon_offsets = np.searchsorted(uncommon_indices, offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "words": np.diff(offsets),
            "known": np.diff(offsets - uncommon_offsets),
            "rare": segment_sums(is_rare.astype(np.int64), offsets),
            "log_counts": segment_sums(log_counts, offsets),
            "rare_log_counts": segment_sums(log_counts * is_rare, offsets),
            "network": log_likelihoods(
                network, tokens, offsets + np.arange(len(offsets))
            )
            / math.log(10),
            "uncommon": pa.ListArray.from_arrays(
                uncommon_offsets, words.take(uncommon_indices).cast(pa.string())
            ),
        }
    )
