"""Score texts with a hidden Markov language model trained by Baum-Welch.

Each text is tokenised into words followed by an end token. The states emit the frequent words, the end token, and a
single symbol for all rare words. That symbol's probability is split among the rare words with add-one smoothing, and
all unseen words share one pseudocount. The part of the model sent to tasks therefore has a fixed size, while the full
word counts stay in a table that grows with the corpus. Frequent words are never joined on, as they would be hot keys.

In each training iteration, every task runs forward-backward on its partition and Spark sums the expected counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import (
    SLICE_BYTES,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_by_size,
    split_words,
    slice_texts_by_bytes,
)
from ledgerspark.llm.hidden_markov import HiddenMarkovModel
from ledgerspark.llm.staging import (
    prepare_for_python_workers,
    releasing_shuffles,
    stage_table,
)

END, RARE, FIRST_WORD = 0, 1, 2
# Symbols are stored as uint16.
MAX_FREQUENT_WORDS = 2**16 - FIRST_WORD
# Forward-backward keeps every position in memory, so longer texts are split into several training sequences.
TRAINING_SEQUENCE_TOKENS = 2048
_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SymbolVocabulary:
    """The frequent words and the count of each symbol in the training texts."""

    words: pa.Array
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the concatenated symbols of all texts, the number of symbols per text, and the rare words in order."""
        words, lengths = split_words(texts)
        ranks = pc.index_in(words, self.words)
        symbols = (ranks.fill_null(RARE - FIRST_WORD).to_numpy() + FIRST_WORD).astype(
            np.uint16
        )
        return (
            np.insert(symbols, np.cumsum(lengths), END),
            lengths + 1,
            words.filter(ranks.is_null()),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `word_counts` holds the `count` of every `word` in the training texts."""

    symbols: SymbolVocabulary
    chain: HiddenMarkovModel
    word_counts: DataFrame
    distinct_words: int


def train_language_model(
    documents: DataFrame,
    states: int = 8,
    rounds: int = 6,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> LanguageModel:
    """Train a language model on the `text` column.

    Words that occur once are always treated as rare, which reserves probability mass for unseen words.

    Words are split on ASCII whitespace, with A-Z lowercased. A null text is treated as empty and has only the end
    token. Rows are not deduplicated. Empty input gives a model with an empty vocabulary.
    """
    if frequent_words > MAX_FREQUENT_WORDS:
        raise ValueError(f"the states can emit at most {MAX_FREQUENT_WORDS} words")
    texts = prepare_for_python_workers(documents.select("text"), "text")
    word_counts = texts.mapInArrow(_count_words, "word string, count bigint").groupBy(
        "word"
    )
    word_counts = stage_table(
        word_counts.agg(F.sum("count").alias("count")), "word-counts"
    )
    distinct_words, total_words = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    top_words = (
        word_counts.filter("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(frequent_words)
        .toArrow()
    )
    counts = top_words["count"].to_numpy()
    vocabulary = SymbolVocabulary(
        top_words["word"].combine_chunks(),
        np.append([documents.count(), total_words - counts.sum()], counts),
    )

    encoded = stage_table(_encode_texts(texts, vocabulary), "symbols")
    hmm = HiddenMarkovModel.initial(vocabulary.counts, states)
    for _ in range(rounds):
        hmm = HiddenMarkovModel.from_counts(_compute_expected_counts(encoded, hmm))
    return LanguageModel(vocabulary, hmm, word_counts, distinct_words)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document with the language model.

    Returns one row per input row: `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score`, `perplexity`.

    `score` is the model's log10 probability of the whole text, and `base_score` is that of an add-one unigram baseline.
    A token is known if it occurred in training. Texts are tokenised as in training; other columns are ignored.
    """
    scored = _compute_forward_scores(
        prepare_for_python_workers(documents.select("doc_id", "text"), "doc_id"),
        model.symbols,
        model.chain,
    )
    scored = stage_table(
        scored.withColumn("row", F.monotonically_increasing_id()), "forward-scores"
    )
    rare_word_stats = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(model.word_counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("weight"),
        )
    )
    counts = model.symbols.counts
    train_tokens = int(counts.sum())
    distinct_tokens = model.distinct_words + int(counts[END] > 0)
    rare_denominator = (
        int(counts[RARE]) + model.distinct_words - len(model.symbols.words) + 1
    )
    n_tokens = F.col("n_tokens")
    rare_weight = F.coalesce("weight", F.lit(0.0))
    base_score = (
        F.col("frequent_weight")
        + rare_weight
        - n_tokens * math.log10(train_tokens + distinct_tokens + 1)
    )
    score = (
        F.col("chain_score")
        + rare_weight
        - F.col("n_rare") * math.log10(rare_denominator)
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10), -score / n_tokens).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts_by_bytes(batch["text"], 4 * SLICE_BYTES):
            words, _ = split_words(batch["text"][chunk])
            yield pa.record_batch(
                words.value_counts().flatten(), names=["word", "count"]
            )


def _encode_texts(texts: DataFrame, vocabulary: SymbolVocabulary) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"], 4 * SLICE_BYTES):
                tokens, lengths, _ = vocabulary.encode(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "symbols": binary_array(
                            tokens, lengths_to_offsets(lengths) * tokens.itemsize
                        )
                    }
                )

    return texts.mapInArrow(encode_batches, "symbols binary")


def _compute_expected_counts(encoded: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Run one E-step over all texts. Only the aggregated counts, the size of the model, are collected to the driver."""
    state_cols = [f"state_{state}" for state in range(len(hmm.start))]
    shape = (1 + len(state_cols) + len(hmm.emission), len(state_cols))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            data, offsets = flatten_bytes(batch["symbols"])
            tokens = data.view(np.uint16)
            starts, lengths = _split_training_sequences(offsets // tokens.itemsize)
            for chunk in slice_by_size(lengths, _TOKENS_PER_BATCH):
                counts += hmm.expected_counts(tokens, starts[chunk], lengths[chunk])
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([rows, *counts[rows].T], names=["row", *state_cols])

    partial_counts = encoded.mapInArrow(
        accumulate_counts,
        ", ".join(["row bigint", *[f"{name} double" for name in state_cols]]),
    )
    with releasing_shuffles(encoded.sparkSession):
        rows, *sums = (
            column.to_numpy()
            for column in partial_counts.groupBy("row")
            .sum(*state_cols)
            .toArrow()
            .columns
        )
    counts = np.zeros(shape)
    counts[rows] = np.column_stack(sums)
    return counts


def _split_training_sequences(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts into training sequences and return their start offsets and lengths, longest first."""
    starts = np.concatenate(
        [
            np.arange(*bounds, TRAINING_SEQUENCE_TOKENS)
            for bounds in zip(offsets, offsets[1:])
        ]
    )
    lengths = np.diff(starts, append=offsets[-1])
    order = np.argsort(-lengths)
    return starts[order], lengths[order]


def _compute_forward_scores(
    texts: DataFrame, vocabulary: SymbolVocabulary, hmm: HiddenMarkovModel
) -> DataFrame:
    """Compute each text's token counts and partial scores, leaving its `rare_words` for a later count lookup."""
    frequent_counts = np.where(
        np.arange(len(vocabulary.counts)) == RARE, 0, vocabulary.counts
    )
    weights = np.log10(frequent_counts + 1)
    is_known = np.sign(frequent_counts)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sort by length, because each chunk takes as many forward steps as its longest text.
            batch = batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
            for chunk in slice_texts_by_bytes(batch["text"], 4 * SLICE_BYTES):
                tokens, lengths, rare_words = vocabulary.encode(batch["text"][chunk])
                starts = lengths_to_offsets(lengths)[:-1]
                order = np.argsort(-lengths)
                n_rare = np.add.reduceat(tokens == RARE, starts, dtype=np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].cast(pa.int64()),
                        "n_tokens": lengths,
                        "n_frequent": np.add.reduceat(is_known[tokens], starts),
                        "n_rare": n_rare,
                        "frequent_weight": np.add.reduceat(weights[tokens], starts),
                        "chain_score": hmm.log10_likelihoods(
                            tokens, starts[order], lengths[order]
                        )[order.argsort()],
                        "rare_words": list_array(rare_words, n_rare),
                    }
                )

    return texts.mapInArrow(
        score_batches,
        "doc_id bigint, n_tokens bigint, n_frequent bigint, n_rare bigint, "
        "frequent_weight double, chain_score double, rare_words array<string>",
    )
