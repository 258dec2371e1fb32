"""Test the hidden Markov model against sums over all state paths, and the scores against reference unigram counts."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerspark.llm import queries
from ledgerspark.llm.hidden_markov import HiddenMarkovModel
from ledgerspark.llm.language_model import (
    END,
    RARE,
    score_documents,
    train_language_model,
)
from tests.llm.support import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import get_dataset_path, collect_sorted_rows


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_expected_unigram_stats(
    train_texts: list[str | None], texts: list[str | None]
) -> list:
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    stats = []
    for doc_tokens in map(tokens, texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        stats.append(
            (
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                pytest.approx(score),
            )
        )
    return stats


def collect_score_stats(scores) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        )
    ]


def test_forward_backward_matches_sum_over_all_paths():
    model = HiddenMarkovModel.initial(np.array([5, 9, 2, 7]), states=3)
    sequences = [[0, 3, 1, 1, 2], [2, 0, 3], [1]]
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    for sequence in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(sequence))))
        path_probs = model.start[paths[:, 0]] * model.transition[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        path_probs *= model.emission[sequence, paths].prod(1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(
                counts,
                ([0, *path[:-1] + 1, *np.add(sequence, 4)], [*path, *path]),
                posterior,
            )
    packed = np.concatenate(sequences), np.array([0, 5, 8]), np.array([5, 3, 1])
    assert model.log10_likelihoods(*packed) == pytest.approx(log_likelihoods)
    assert model.expected_counts(*packed) == pytest.approx(counts)


def test_distributed_training_learns_word_order_and_matches_local_training(spark):
    rng = random.Random(2)
    word_classes = [
        ["the", "a", "one"],
        ["cat", "dog", "fox", "owl"],
        ["sees", "bites", "feeds"],
    ]
    texts = [
        " ".join(rng.choice(word_class) for word_class in word_classes * 8)
        for _ in range(201)
    ]
    model = train_language_model(documents(spark, texts[1:]), states=6, rounds=10)
    shuffled_text = " ".join(rng.sample(texts[0].split(), 24))
    ordered_row, shuffled_row = (
        score_documents(documents(spark, [texts[0], shuffled_text]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        ordered_row.score > ordered_row.base_score + 5
        and shuffled_row.score < shuffled_row.base_score
    )

    local_model = HiddenMarkovModel.initial(model.symbols.counts, states=6)
    symbols, lengths, _ = model.symbols.encode(
        documents(spark, texts[1:]).toArrow()["text"].combine_chunks()
    )
    for _ in range(10):
        local_model = HiddenMarkovModel.from_counts(
            local_model.expected_counts(symbols, np.arange(200) * 25, lengths)
        )
    assert model.chain.emission == pytest.approx(local_model.emission)


def test_handles_edge_case_rows_and_rare_words(spark):
    train_texts = [
        "A a\ta b b c",
        "c d É",
        "c d É",
        None,
        "",
        generate_text(random.Random(1), 9000, "abc"),
    ]
    model = train_language_model(
        documents(spark, train_texts), rounds=1, frequent_words=3
    )
    texts = ["d", "unseen", "é", *train_texts]
    df = spark.createDataFrame(
        [(None, "d"), (None, "d"), *enumerate(texts)], DOCUMENT_SCHEMA
    )
    scores = score_documents(df.selectExpr("*", "1 AS row", "2 AS score"), model)
    assert collect_score_stats(scores) == compute_expected_unigram_stats(
        train_texts, ["d", "d", *texts]
    )

    counts = Counter(word for text in train_texts for word in tokens(text)[:-1])
    rare_total = sum(count + 1 for _, count in counts.most_common()[3:]) + 1
    (rare_log_prob,) = model.chain.log10_likelihoods(
        np.array([RARE, END]), np.array([0]), np.array([2])
    )
    scores_by_id = dict(collect_sorted_rows(scores, "doc_id", "score"))
    assert [scores_by_id[0], scores_by_id[1]] == pytest.approx(
        [rare_log_prob + math.log10(count / rare_total) for count in (3, 1)]
    )
    assert all(-math.inf < score < 0 for score in scores_by_id.values())


def test_handles_empty_inputs(spark):
    model = train_language_model(documents(spark, []), rounds=1)
    assert score_documents(documents(spark, []), model).collect() == []
    assert collect_score_stats(score_documents(documents(spark, ["a b"]), model)) == [
        (3, 0, 0, 0.0)
    ]


def test_query_trains_on_six_folds_and_beats_unigram_baseline_on_held_out_fold(spark):
    data_dir = get_dataset_path("sf0.001")
    corpus = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus["doc_id"]
    ]
    scores = queries.language_model_scores(spark, data_dir)
    assert collect_sorted_rows(scores, "doc_id", "held_out") == list(
        zip(corpus["doc_id"], held_out)
    )
    train_texts = [
        text for text, is_held_out in zip(corpus["text"], held_out) if not is_held_out
    ]
    assert collect_score_stats(scores) == compute_expected_unigram_stats(
        train_texts, corpus["text"]
    )
    assert (
        scores.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )
