"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import queries
from ledgerspark.llm.boosting import fit_trees
from ledgerspark.llm.calibration import fit_sigmoid, sigmoid
from ledgerspark.llm.personal_data import redact_personal_data, train_detector
from ledgerspark.llm.span_candidates import find_candidates
from ledgerspark.llm.span_examples import generate_synthetic_examples
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


def is_card(value: str) -> bool:
    digits = re.sub(r"\D", "", value)[::-1]
    luhn_digits = "".join(
        str(int(digit) * (1 + index % 2)) for index, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (r"[0-9]([ -]?[0-9])+", is_card),
    (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.sub(r"\D", "", value)) <= 15,
    ),
]
FRAGMENTS = [
    *"a_@.-+ (0159é",
    "a@b.c",
    "1.2.",
    "255.",
    "0000",
    "256",
    "4111 1111 ",
    "11111111",
    "+48 123 ",
]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    return documents(spark, [generate_text(rng, 60) for _ in range(200)])


@pytest.fixture(scope="module")
def detector(corpus):
    return train_detector(generate_synthetic_examples(corpus))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_certain_spans_match_reference_rules(text):
    expected = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        candidate[:3] for candidate in find_candidates(text) if candidate.certain
    ] == sorted(expected)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a.", "+1", "a@", "f:", "a1-"])
def test_repetitive_input_avoids_quadratic_runtime(unit):
    start_time = time.process_time()
    find_candidates(unit * 100_000 + " @ 1")
    assert time.process_time() - start_time < 10


def test_trees_learn_xor_and_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        (fit_trees(features[:3000], labels[:3000]).margins(features[3000:]) > 0)
        == labels[3000:]
    ).mean() > 0.96
    margins = rng.normal(size=20_000)
    assert fit_sigmoid(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    ) == pytest.approx([2, -1], abs=0.1)


def test_high_recall_and_low_false_positive_rate_on_holdout_set(corpus, detector):
    holdout_df = generate_synthetic_examples(corpus, 1500, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    evaluation_df = redact_personal_data(holdout_df, detector).selectExpr(
        "size(truth) > 0 AS personal",
        "size(spans) > 0 AS flagged",
        "exists(spans, s -> exists(truth, t -> s.start <= t.start AND s.end >= t.end)) AS covered",
    )
    recall, false_positive_rate = evaluation_df.selectExpr(
        "count_if(covered) / count_if(personal)",
        "count_if(flagged AND NOT personal) / count_if(NOT personal)",
    ).first()
    assert recall > 0.97 and false_positive_rate < 0.05


def test_redaction_depends_on_format_and_context(spark, detector):
    digest = "3f2a9c1be47d05886aa1c0de94b7f3125e6d8c90"
    cases = {
        "😀 write to jo.doe@mail.example.com or call (020) 555-0134.": "😀 write to [EMAIL] or call [PHONE].",
        "try jo [at] example [dot] org from 192.0.2.17": "try [EMAIL] from [IP]",
        "paid with 4111 1111 1111 1111 and 4111111111111112 today": "paid with [CARD] and [CARD] today",
        f'set token = "{digest}" there': 'set token = "[SECRET]" there',
        f"fixed in commit {digest} today": None,
        "your order 4111111111111112 left on 2024-03-15 with version 10.2.3041.77": None,
    }
    result = redact_personal_data(documents(spark, cases), detector)
    assert collect_sorted_rows(result, "text", "redacted") == sorted(
        (text, redacted or text) for text, redacted in cases.items()
    )


def test_handles_edge_case_rows(spark, detector):
    df = documents(spark, [None, "", "x" * 2_000_000 + " a@b.example"]).selectExpr(
        "*", "1 AS spans", "2 _findings"
    )
    result = redact_personal_data(df.union(df), detector).selectExpr(
        "doc_id", "spans.start", "length(redacted)"
    )
    assert collect_sorted_rows(result)[::2] == [
        (0, [], None),
        (1, [], 0),
        (2, [2_000_001], 2_000_008),
    ]
    assert redact_personal_data(documents(spark, []), detector).collect() == []
    assert generate_synthetic_examples(documents(spark, []), 10).count() == 10


def test_query_counts_certain_spans_and_lists_all_spans(spark, tmp_path):
    texts = [None, "é 1.2.3.4@a.example and +1 (020) 555-0134 and 4111111111111112 too"]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    certain_spans = "email:2:19,ip:2:9,phone:24:41"
    assert collect_sorted_rows(queries.personal_data_spans(spark, str(tmp_path))) == [
        (1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        (
            2,
            1,
            1,
            0,
            1,
            hashlib.sha256(certain_spans.encode()).hexdigest(),
            f"{certain_spans},card:46:62",
        ),
    ]
