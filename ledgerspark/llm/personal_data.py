"""Detect and redact personal data (PII) by classifying candidate spans with boosted trees.

High-recall patterns generate candidate spans, which may overlap (`span_candidates`). Boosted trees score each span on
its format and context, and the score is calibrated to a probability and compared with a per-kind threshold.
Well-formed addresses and numbers that pass validation are marked `certain` and redacted regardless of score.
Detection requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import slice_texts_by_bytes
from ledgerspark.llm.boosting import BoostedTrees, fit_trees
from ledgerspark.llm.calibration import fit_sigmoid, sigmoid
from ledgerspark.llm.span_candidates import (
    KINDS,
    Candidate,
    extract_features,
    find_candidates,
)
from ledgerspark.llm.staging import prepare_for_python_workers, unique_column_name

_CANDIDATES_PER_BATCH = 20_000
_SPAN_FIELDS = dict(
    kind=pa.string(),
    start=pa.int64(),
    end=pa.int64(),
    probability=pa.float64(),
    certain=pa.bool_(),
)
_FINDINGS_SCHEMA = """struct<
    spans: array<struct<kind: string, start: bigint, end: bigint, probability: double, certain: boolean>>,
    redacted: string>"""


@dataclass(frozen=True)
class SpanDetector:
    """A boosted-tree span classifier with its calibration slope and intercept and per-kind redaction thresholds."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: list[float]

    def find(self, texts: list[str]) -> Iterator[list[tuple[Candidate, float]]]:
        """Yield the selected spans for each text in order, with their probabilities."""
        candidate_lists = [find_candidates(text) for text in texts]
        features = (
            extract_features(text, candidate)
            for text, candidates in zip(texts, candidate_lists)
            for candidate in candidates
        )
        probabilities = self._probabilities(features)
        for text, candidates in zip(texts, candidate_lists):
            yield self._choose(
                len(text), list(zip(candidates, islice(probabilities, len(candidates))))
            )

    def _probabilities(self, features: Iterator[list[float]]) -> Iterator[float]:
        for rows in batched(features, _CANDIDATES_PER_BATCH):
            yield from sigmoid(
                np.polyval(self.calibration, self.trees.margins(np.array(rows)))
            )

    def _choose(
        self, text_length: int, scored_spans: list[tuple[Candidate, float]]
    ) -> list[tuple[Candidate, float]]:
        """Select all `certain` spans, then others that meet their threshold and add coverage, most probable first."""
        covered, selected = bytearray(text_length), []
        for span, probability in sorted(
            scored_spans, key=lambda pair: (not pair[0].certain, -pair[1])
        ):
            if (
                span.certain
                or probability >= self.thresholds[span.kind]
                and 0 in covered[span.start : span.end]
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append((span, probability))
        return sorted(selected)


def train_detector(
    examples: DataFrame, max_candidates: int = 50_000, recall_weight: float = 2.0
) -> SpanDetector:
    """Train on texts with labelled `spans` (kind, start, end), e.g. from `span_examples.generate_synthetic_examples`.

    Up to `max_candidates` labelled candidates are sampled by hash. Three quarters train the trees. The rest are held
    out to calibrate the scores and select each kind's threshold by maximising F-beta, with `recall_weight` as beta.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "kind": pa.int32(),
                "features": pa.list_(pa.float64()),
                "label": pa.bool_(),
            }
        )
        for batch in batches:
            for batch_slice in slice_texts_by_bytes(batch["text"]):
                rows = [
                    row
                    for example in batch[batch_slice].to_pylist()
                    for row in _label_candidates(**example)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    candidates = examples.select("text", "spans").mapInArrow(
        label_batches, "kind int, features array<double>, label boolean"
    )
    sample = (
        candidates.orderBy(F.xxhash64("features", "label"))
        .limit(max_candidates)
        .toArrow()
    )
    if len(sample) < 4:
        raise ValueError("the examples hold too few candidate spans to learn from")
    kinds, labels = sample["kind"].to_numpy(), sample["label"].to_numpy()
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)

    is_holdout = np.arange(len(sample)) % 4 == 3
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = fit_sigmoid(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))
    kind_masks = [kinds == kind for kind in range(len(KINDS))]
    thresholds = [
        _select_threshold(probabilities[mask], labels[mask], recall_weight)
        for mask in kind_masks
    ]
    return SpanDetector(trees, calibration, thresholds)


def redact_personal_data(documents: DataFrame, detector: SpanDetector) -> DataFrame:
    """Add the `spans` detected in each row's `text`, and a `redacted` copy that replaces them with tags like `[EMAIL]`.

    A span has `kind`, `start`, `end` (code points, end exclusive), `probability` and `certain`. Spans are ordered by
    start and then by kind. They may overlap, in which case they share one tag. Null text has no spans and stays null.
    Other columns are preserved unless an output column has the same name.
    """

    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"spans": pa.list_(pa.struct(_SPAN_FIELDS)), "redacted": pa.string()}
        )
        for batch in batches:
            for batch_slice in slice_texts_by_bytes(batch):
                texts = batch[batch_slice].fill_null("").to_pylist()
                yield pa.array(
                    list(map(_build_findings, texts, detector.find(texts))), result_type
                )

    findings_col = unique_column_name(documents, "findings")
    annotated = prepare_for_python_workers(documents, "text").withColumn(
        findings_col, F.arrow_udf(redact, _FINDINGS_SCHEMA)(F.make_valid_utf8("text"))
    )
    redacted = F.coalesce(F.col(findings_col)["redacted"], F.col("text"))
    return annotated.withColumns(
        {"spans": F.col(findings_col)["spans"], "redacted": redacted}
    ).drop(findings_col)


def _label_candidates(text: str | None, spans: list[dict] | None) -> Iterator[dict]:
    ground_truth = {(span["kind"], span["start"], span["end"]) for span in spans or ()}
    for candidate in find_candidates(text or ""):
        label = (KINDS[candidate.kind], candidate.start, candidate.end) in ground_truth
        yield {
            "kind": candidate.kind,
            "features": extract_features(text, candidate),
            "label": label,
        }


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the highest F-beta score, breaking ties by distance from 0.5."""

    def score_threshold(threshold: float) -> tuple[float, float]:
        predicted = probabilities >= threshold
        return (predicted & labels).sum() / max(
            recall_weight**2 * labels.sum() + predicted.sum(), 1
        ), -abs(threshold - 0.5)

    return max((step / 20 for step in range(1, 20)), key=score_threshold)


def _build_findings(
    text: str, chosen: list[tuple[Candidate, float]]
) -> tuple[list[tuple], str | None]:
    """Return the span rows and the redacted text. The text is None if there is nothing to redact."""
    parts, cursor = [], 0
    for span, _ in chosen:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    spans = [
        (KINDS[span.kind], span.start, span.end, probability, span.certain)
        for span, probability in chosen
    ]
    return spans, "".join([*parts, text[cursor:]]) if chosen else None
