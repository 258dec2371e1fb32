"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import random

import pytest

import corpus_pipeline
from ledgerspark.llm.piece_encoding import decode_ids
from ledgerspark.llm.queries import load_vocabulary
from ledgerspark.llm.staging import stage_table
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import get_final_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LETTERS = {"p": "abcdefgh", "q": "ijklmnop", "r": "qrstuvwx"}
QUESTION = generate_text(random.Random(9), 20, LETTERS["p"])


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    rng = random.Random(1)
    langs = dict(enumerate("pqr" * 10))
    clean_texts = {
        n: "\n".join(generate_text(rng, 40, LETTERS[lang]) for _ in range(3))
        for n, lang in langs.items()
    }
    unique_line = generate_text(rng, 30, LETTERS["p"])
    dirty_texts = {
        30: None,
        31: "1234 ...",
        32: clean_texts[0],
        33: unique_line
        + "\n"
        + replace_random_words(rng, clean_texts[3].split("\n")[1], 1),
        34: clean_texts[6].replace("\n", " "),
        35: f"{generate_text(rng, 200, LETTERS['p'])} {QUESTION}",
    }
    texts = [*clean_texts.items(), *dirty_texts.items(), (1, clean_texts[1])]
    rows = [(n, text, langs.get(n), None, text and len(text)) for n, text in texts]
    conflicting_cols = [
        "score",
        "ambiguous",
        "row",
        "n_lines",
        "document",
        "_key",
        "token_ids",
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", *[f"'mine' AS {name}" for name in conflicting_cols]
    )

    input_dtypes, dropped_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes and collect_sorted_rows(
            docs_df.select(*conflicting_cols).distinct()
        ) == [("mine",) * len(conflicting_cols)]
        previous_df, docs_df = docs_df, stage_table(stage(spark, docs_df, folder), name)
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert list(dropped_ids.values()) == [[30, 31], [32], [1, 34], [35], []]
    decoded_df = docs_df.select(
        "doc_id", decode_ids("token_ids", load_vocabulary()), "n_chars"
    )
    assert collect_sorted_rows(decoded_df) == [
        (n, text, len(text)) for n, text in (clean_texts | {33: unique_line}).items()
    ]


def test_line_deduplication_splits_text_only_once(spark, folder):
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, ["a\nb", "b\n \na", "c\na", " "]), folder
    )
    assert get_final_plan(deduped_df).count("split(") == 1
    assert collect_sorted_rows(deduped_df) == [(0, "a\nb"), (2, "c"), (3, " ")]


def test_empty_corpus(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
