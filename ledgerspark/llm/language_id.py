"""Identify languages with error-correcting output codes.

Each language has a codeword. Each bit of the code splits the languages into two classes and is predicted by a binary
naive Bayes classifier on hashed byte n-grams. A text is assigned the language whose codeword has the lowest logistic
loss, with each bit weighted by its reliability for that language (loss-weighted decoding; Escalera, Pujol and Radeva,
2010). Codewords are far apart in Hamming distance, so decoding tolerates a few bit errors. If two codewords fit almost
equally well, the text is flagged as ambiguous.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import (
    SLICE_BYTES,
    flatten_bytes,
    list_array,
    releasing_memory,
    slice_texts_by_bytes,
)
from ledgerspark.llm.calibration import fit_sigmoid
from ledgerspark.llm.staging import (
    prepare_for_python_workers,
    stage_table,
    unique_column_name,
)

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
_BUCKET_BITS = 17
# Added to every n-gram's frequency in both classes of a bit, so that an unseen n-gram gets zero weight.
_FREQUENCY_FLOOR = 1e-6
# Added to the text length when averaging margins, which lowers the confidence for short texts.
_SMOOTHING_BYTES = 8
# Up to this many languages, the code has one bit for every possible binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 6
# This byte never occurs in valid UTF-8, so it is a safe delimiter between texts.
_SEPARATOR_BYTE = 0xFF


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model.

    `code` (+1 or -1) and `reliability` have one row per language; `weights` and `calibration` have one row per bit.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit classifier margins to language probabilities."""
        log_odds = margins * self.calibration[:, 0] + self.calibration[:, 1]
        losses = np.logaddexp(0, -log_odds) @ (self.reliability * (self.code > 0)).T
        losses += np.logaddexp(0, log_odds) @ (self.reliability * (self.code < 0)).T
        # Two codewords differ in about half their bits, so twice the gap in mean loss is the log odds between them.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one row per language.

    Uses an exhaustive code for a small number of languages, otherwise the best separated of several random codes.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (split_masks >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(n_languages)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    off_diagonal = ~np.eye(n_languages, dtype=bool)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(200)),
        key=lambda code: (code @ code.T)[off_diagonal].max(),
    )


def train_identifier(
    documents: DataFrame, calibration_rows: int = 8000
) -> LanguageIdentifier:
    """Train a model on the rows that have a non-null `lang` and at least one letter in `text`.

    N-grams are counted over all of these rows. The bit classifiers are then calibrated, and their reliability measured,
    on a hash-based sample of at most `calibration_rows` rows, roughly balanced across languages.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", _valid_text().alias("text")
    )
    row_counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(row_counts)
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageIdentifier(
            languages, code, code, np.zeros((0, 2**_BUCKET_BITS)), np.zeros((0, 2))
        )

    labelled = labelled.select(
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
        "text",
    )
    weights = _compute_bit_weights(prepare_for_python_workers(labelled, "text"), code)
    fractions = F.lit(
        [
            calibration_rows / len(languages) / row_counts[language]
            for language in languages
        ]
    )
    hashed = labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    labels, margins = _collect_sample_margins(
        hashed.filter(F.col("draw") < fractions[F.col("language")]),
        weights,
        calibration_rows,
    )

    calibration = np.array(
        [
            fit_sigmoid(margin, bits > 0)
            for margin, bits in zip(margins.T, code[labels].T)
        ]
    )
    is_correct = (margins * calibration[:, 0] + calibration[:, 1]) * code[labels] > 0
    reliability = np.array(
        [
            is_correct[labels == language].sum(axis=0) + 1
            for language in range(len(languages))
        ]
    )
    return LanguageIdentifier(
        languages,
        code,
        reliability / reliability.sum(1, keepdims=True),
        weights,
        calibration,
    )


def identify_languages(
    documents: DataFrame, model: LanguageIdentifier, min_score_gap: float = 0.2
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score` and an `ambiguous` flag. Only `text` is read.

    A prediction is ambiguous if the top two probabilities differ by less than `min_score_gap`; ties go to the language
    that sorts first. A text that is null or has no letters gets `und` with score 0, as does every text if the model has
    no languages. Existing columns are preserved unless they share a name with an output column.
    """

    @releasing_memory
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            probs = model.decode(_compute_margins(texts, model.weights))
            second, best = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)[:, -2:].T
            language = pa.array(model.languages).take(probs.argmax(axis=1))
            yield pa.StructArray.from_arrays(
                [language, best, best - second < min_score_gap], names=list(defaults)
            )

    defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}
    result = F.struct(*[F.lit(value).alias(field) for field, value in defaults.items()])
    if model.languages:
        predicted = F.arrow_udf(
            predict, "struct<lang_pred: string, score: double, ambiguous: boolean>"
        )(_valid_text())
        result = F.when(_has_letter(), predicted).otherwise(result)
    # Explode a single-element array so that a downstream filter does not evaluate the UDF a second time.
    temp_col = unique_column_name(documents, "prediction")
    predictions = prepare_for_python_workers(documents, "text").withColumn(
        temp_col, F.explode(F.array(result))
    )
    return predictions.withColumns(
        {field: F.col(temp_col)[field] for field in defaults}
    ).drop(temp_col)


def filter_identified_documents(
    documents: DataFrame, model: LanguageIdentifier, min_score_gap: float = 0.2
) -> DataFrame:
    """Keep the rows whose text contains a letter and has an unambiguous language, preserving all columns.

    A model with fewer than two languages never flags a text as ambiguous, so it drops only texts without letters.
    """
    packed = documents.filter(_has_letter()).select("text", F.struct("*").alias("row"))
    return (
        identify_languages(packed, model, min_score_gap)
        .filter("NOT ambiguous")
        .select("row.*")
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _valid_text() -> Column:
    return F.make_valid_utf8("text")


def _compute_bit_weights(labelled: DataFrame, code: np.ndarray) -> np.ndarray:
    """Compute, for each bit and n-gram, the log ratio of its mean per-language frequency in the bit's two classes."""
    counts = labelled.mapInArrow(
        _count_ngrams, "language bigint, bucket bigint, count bigint"
    )
    by_language = counts.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )
    by_language = stage_table(by_language, "ngram-counts")
    totals = dict(by_language.groupBy("language").sum("count").collect())
    class_masks = np.hstack([code > 0, code < 0])
    scales = (
        class_masks
        / class_masks.sum(axis=0)
        / np.array([totals[language] for language in range(len(code))])[:, None]
    )
    means = [
        F.sum(F.col("count") * F.lit(scale.tolist())[F.col("language")])
        for scale in scales.T
    ]
    buckets, *means = (
        column.to_numpy()
        for column in by_language.groupBy("bucket").agg(*means).toArrow().columns
    )
    log_positive, log_negative = np.split(np.log(np.array(means) + _FREQUENCY_FLOOR), 2)
    weights = np.zeros((code.shape[1], 2**_BUCKET_BITS), np.float32)
    weights[:, buckets] = log_positive - log_negative
    return weights


@releasing_memory
def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            counts = np.zeros(2**_BUCKET_BITS, np.int64)
            for _, _, buckets in _iter_ngram_buckets(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                counts += np.bincount(buckets.ravel(), minlength=len(counts))
            nonzero = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )


def _collect_sample_margins(
    sample: DataFrame, weights: np.ndarray, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    def compute_batch_margins(texts: pa.Array) -> pa.Array:
        return list_array(
            _compute_margins(texts, weights).ravel(), np.full(len(texts), len(weights))
        )

    scored = sample.select(
        "draw",
        "language",
        F.arrow_udf(compute_batch_margins, "array<double>")("text").alias("margins"),
    )
    scored = (
        stage_table(scored, "bit-margins")
        .orderBy("draw", "language")
        .limit(max_rows)
        .toArrow()
    )
    return scored["language"].to_numpy(), pc.list_flatten(
        scored["margins"]
    ).to_numpy().reshape(-1, len(weights))


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute the margin for each text and bit: the sum of n-gram weights divided by the smoothed byte length."""
    sums = np.zeros((len(texts), len(weights)))
    sizes = np.full(len(texts), _SMOOTHING_BYTES)
    for rows, starts, buckets in _iter_ngram_buckets(texts):
        sizes[rows] += np.diff(starts, append=len(buckets))
        for bit, bit_weights in enumerate(weights):
            sums[rows, bit] += np.add.reduceat(
                bit_weights.take(buckets.ravel()), starts * len(NGRAM_BYTES)
            )
    return sums / sizes[:, None]


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, their start offsets and the n-gram hash buckets per position for each chunk of bytes.

    Bucket 0 marks the separator positions between texts, which have no n-gram.
    """
    for text_slice in slice_texts_by_bytes(texts):
        data, offsets = _normalize_and_pad(texts[text_slice])
        for chunk_start in range(0, offsets[-1], SLICE_BYTES // 4):
            size = min(SLICE_BYTES // 4, offsets[-1] - chunk_start)
            windows = np.ndarray(size, "<u4", data, chunk_start, strides=1).copy()
            buckets = np.empty((size, len(NGRAM_BYTES)), np.intp)
            for column, length in enumerate(NGRAM_BYTES):
                hashes = (windows & np.uint32(256**length - 1)) * np.uint32(0x9E3779B1)
                buckets[:, column] = hashes >> np.uint32(32 - _BUCKET_BITS)
            buckets[
                np.flatnonzero(
                    data[chunk_start : chunk_start + size] == _SEPARATOR_BYTE
                )
            ] = 0
            rows = np.flatnonzero(
                (offsets[:-1] < chunk_start + size) & (offsets[1:] > chunk_start)
            )
            yield text_slice.start + rows, np.maximum(
                offsets[rows] - chunk_start, 0
            ), buckets


def _normalize_and_pad(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse runs of non-letter ASCII to one space, and pad so no n-gram spans two texts."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.binary())
    data, _ = flatten_bytes(
        pc.binary_join_element_wise(b"", lowercased, bytes([_SEPARATOR_BYTE] * 3), b" ")
    )
    translation_table = bytes(
        byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_space = data == ord(" ")
    data = data[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    ends = np.flatnonzero(data == _SEPARATOR_BYTE)[2::3] + 1
    return np.append(data, np.zeros(3, np.uint8)), np.append(0, ends)
