"""Remove long repeated substrings from a corpus, using a suffix order derived from a prefix-free parse.

A substring is repeated if its suffix shares that prefix with an adjacent suffix in the corpus's suffix array. The array
is therefore only needed up to the minimum match length, and only where such a match is possible (see `prefix_free`):

1. Parse the texts into phrases and count them to build the dictionary.
2. Bucket suffixes by their first complete phrase, which matching suffixes always share. Skip phrases that occur only
   once, which eliminates most of a corpus.
3. Deduplicate parse entries with identical contexts. They are known repeats and only need to be sorted once, so the
   cost of repetitive text scales with its distinct content.
4. Sort each bucket's distinct contexts into corpus suffix order using the dictionary and parse suffix arrays. Sort hot
   buckets in consecutive blocks, then count only the substrings that can match across a block boundary.

Phrases and contexts are shuffled as fingerprints (128 bits combined); only the contexts in step 4 are shuffled as bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import flatten_bytes, slice_texts_by_bytes
from ledgerspark.llm.prefix_free import PrefixFreeParser
from ledgerspark.llm.staging import (
    document_key,
    prepare_for_python_workers,
    join_lookup,
    stage_table,
)
from ledgerspark.operators.joins import join_summary, union_all

# A phrase with more distinct contexts than this is a hot bucket and is sorted across tasks.
CROWDED_CONTEXTS = 2048
_CONTEXTS_PER_BLOCK = 8192
_CONTEXTS_PER_RANGE = 16 * _CONTEXTS_PER_BLOCK
# Number of offsets from the trigger to sample when choosing a hot bucket's sort direction.
_PROBES = 5
_SPAN = ("document", "start", "stop")


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    hot_bucket_threshold: int = CROWDED_CONTEXTS,
) -> DataFrame:
    """Add `removed_spans` (start and stop offsets in UTF-8 bytes) and the remaining `kept_bytes` to every row.

    A byte is removed if it is covered by a substring of `min_bytes` that also occurs elsewhere in the input, in the
    same text or another. All occurrences are removed, and matches never cross text boundaries. Spans are maximal and
    sorted. They may split a character, so the remainder is returned as bytes. Null text is treated as empty. Duplicate
    rows count as repeats of each other. Other columns are preserved unless an output column has the same name.
    """
    texts = prepare_for_python_workers(
        documents.select("doc_id", "text"), "doc_id"
    ).select(document_key().alias("document"), "text")
    spans = _find_repeated_spans(
        texts, PrefixFreeParser(min_bytes), hot_bucket_threshold
    )
    spans = spans.groupBy("document").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    joined, lookup_col = join_lookup(
        documents, document_key(), stage_table(spans, "repeated-spans")
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans_in_batches,
        "struct<spans: array<struct<start: bigint, stop: bigint>>, kept: binary>",
    )
    joined = joined.withColumn(
        lookup_col,
        remove_spans_udf(F.coalesce("text", F.lit("")).cast("binary"), lookup_col),
    )
    return joined.withColumns(
        {
            "removed_spans": F.col(lookup_col)["spans"],
            "kept_bytes": F.col(lookup_col)["kept"],
        }
    ).drop(lookup_col)


def _find_repeated_spans(
    texts: DataFrame, parser: PrefixFreeParser, hot_bucket_threshold: int
) -> DataFrame:
    entries = stage_table(_parse_texts(texts, parser), "parse")
    dictionary = entries.groupBy("phrase").agg(
        F.count("*").alias("occurrences"),
        (F.min("context") < F.max("context")).alias("branches"),
    )
    repeated_phrases = dictionary.filter("occurrences > 1").drop("occurrences")
    entries = stage_table(
        join_summary(entries, repeated_phrases, ["phrase"], "inner"), "recurring-parse"
    )

    branching_entries = entries.filter("branches")
    distinct_contexts = branching_entries.groupBy("phrase", "context").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("document", "start", "lead", "stop")).alias("place"),
    )
    distinct_contexts = stage_table(
        distinct_contexts.select("phrase", "context", "copies", "place.*"), "contexts"
    )
    duplicate_entries = branching_entries.join(
        distinct_contexts.filter("copies > 1"), ["phrase", "context"], "left_semi"
    )

    hot_bucket_flags = distinct_contexts.groupBy("phrase").agg(
        (F.count("*") > hot_bucket_threshold).alias("crowded")
    )
    contexts_with_bytes = stage_table(
        _attach_context_bytes(
            join_summary(distinct_contexts, hot_bucket_flags, ["phrase"]), texts
        ),
        "spelt-contexts",
    )
    small_bucket_spans = _find_repeats_by_suffix_sort(
        contexts_with_bytes.filter("NOT crowded"), parser, distinct_contexts.count()
    )
    hot_bucket_spans = _find_repeats_in_hot_buckets(
        contexts_with_bytes.filter("crowded"), parser
    )
    return union_all(
        [
            df.select(*_SPAN)
            for df in (
                entries.filter("NOT branches"),
                duplicate_entries,
                small_bucket_spans,
                hot_bucket_spans,
            )
        ]
    )


def _parse_texts(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"]):
                row_indices, entries = parser.parse(
                    *flatten_bytes(batch["text"][row_slice])
                )
                yield pa.record_batch(
                    {
                        "document": batch["document"][row_slice].take(row_indices),
                        **entries,
                    }
                )

    fields_ddl = "start bigint, lead bigint, stop bigint, phrase bigint, context bigint"
    return texts.mapInArrow(
        parse_batches, f"{_document_field_ddl(texts)}, {fields_ddl}"
    )


def _document_field_ddl(df: DataFrame) -> str:
    return f"document {df.schema['document'].dataType.simpleString()}"


def _attach_context_bytes(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each context's `bytes`, fetching each text once regardless of how many contexts it contains.

    Deduplicate after the join, where duplicate rows are already adjacent, so the texts are sorted only once.
    """

    def extract_slices(
        text_bytes: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        rows = zip(
            (text.as_py() for text in text_bytes), starts.to_pylist(), stops.to_pylist()
        )
        slices = (
            [text[start:stop] for start, stop in zip(*bounds)] for text, *bounds in rows
        )
        return pa.array(slices, pa.list_(pa.binary()))

    entry = F.struct("phrase", "crowded", "start", "lead", "stop")
    entries_by_document = contexts.groupBy("document").agg(
        F.collect_list(entry).alias("entry")
    )
    context_bytes = F.arrow_udf(extract_slices, "array<binary>")(
        F.col("text").cast("binary"), "entry.start", "entry.stop"
    )
    return (
        texts.join(entries_by_document.hint("merge"), "document")
        .dropDuplicates(["document"])
        .select(
            "document", F.inline(F.arrays_zip("entry", context_bytes.alias("bytes")))
        )
        .select("document", "entry.*", "bytes")
    )


def _find_repeats_by_suffix_sort(
    contexts: DataFrame, parser: PrefixFreeParser, count: int
) -> DataFrame:
    """Sort blocks of complete buckets and return the spans covered by their repeated suffixes."""

    def sort_block(block: pa.Table) -> pa.Table:
        repeat_mask, _ = parser.repeated_suffixes(
            block["bytes"].to_pylist(), block["lead"].to_numpy()
        )
        return pa.table(_compute_covered_spans(block, repeat_mask, parser))

    block_id = F.pmod("phrase", F.lit(max(1, math.ceil(count / _CONTEXTS_PER_BLOCK))))
    schema = f"{_document_field_ddl(contexts)}, start bigint, stop bigint"
    return (
        contexts.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(sort_block, schema)
    )


def _compute_covered_spans(
    block: pa.Table | pa.RecordBatch, repeat_mask: np.ndarray, parser: PrefixFreeParser
) -> dict:
    """Return one span per context with repeats. All overlap at the trigger, so the outermost two define the span."""
    row_indices = np.flatnonzero(repeat_mask.any(axis=1))
    trigger = (block["start"].to_numpy() + block["lead"].to_numpy())[row_indices]
    min_offset = repeat_mask[row_indices].argmax(axis=1)
    max_offset = parser.gap - 1 - repeat_mask[row_indices, ::-1].argmax(axis=1)
    return dict(
        zip(
            _SPAN,
            [
                block["document"].take(row_indices),
                trigger - max_offset,
                trigger - min_offset + parser.depth,
            ],
        )
    )


def _find_repeats_in_hot_buckets(
    contexts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Find repeated spans in hot buckets by sorting them in blocks.

    Each block emits its own spans, plus one row for each `string` that may match across a block boundary.
    """

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start in range(0, len(batch), _CONTEXTS_PER_BLOCK):
                block = batch.slice(block_start, _CONTEXTS_PER_BLOCK)
                repeat_mask, later_occurrences = parser.repeated_suffixes(
                    block["bytes"].to_pylist(), block["lead"].to_numpy()
                )
                spans = _compute_covered_spans(block, repeat_mask, parser)
                nulls = pa.nulls(len(spans["start"]), pa.int64())
                yield pa.record_batch({**spans, "phrase": nulls, "string": nulls})

                row_indices, offsets, fingerprints = parser.border_strings(
                    block, later_occurrences
                )
                starts = block["start"].to_numpy()[row_indices] + offsets
                spans = dict(
                    zip(
                        _SPAN,
                        [
                            block["document"].take(row_indices),
                            starts,
                            starts + parser.depth,
                        ],
                    )
                )
                yield pa.record_batch(
                    {
                        **spans,
                        "phrase": block["phrase"].take(row_indices),
                        "string": fingerprints,
                    }
                )

    count = contexts.count()
    if not count:
        return contexts
    schema = f"{_document_field_ddl(contexts)}, start bigint, stop bigint, phrase bigint, string bigint"
    block_results = stage_table(
        _sort_buckets_by_key(contexts, parser, count).mapInArrow(sort_blocks, schema),
        "crowd-repeats",
    )
    boundary_strings = block_results.filter("string IS NOT NULL")
    repeated_strings = (
        boundary_strings.groupBy("phrase", "string").count().filter("count > 1")
    )
    return block_results.filter("string IS NULL").union(
        join_summary(
            boundary_strings, repeated_strings, ["phrase", "string"], "left_semi"
        )
    )


def _sort_buckets_by_key(
    contexts: DataFrame, parser: PrefixFreeParser, count: int
) -> DataFrame:
    """Range-partition and sort each bucket by a `key` read forwards or `backwards` from the trigger.

    Both directions find the same repeats. The one with higher cardinality leaves fewer candidates at block boundaries.
    """

    def estimate_cardinality(start: str, length: str) -> Column:
        return F.approx_count_distinct(
            F.expr(f"substring(bytes, int({start}) + 1, int({length}))"), rsd=0.2
        )

    cardinality_ratios = [
        estimate_cardinality(f"greatest(lead - {offset}, 0)", f"least(lead, {offset})")
        / estimate_cardinality("lead", f"{parser.depth - offset}")
        for offset in np.linspace(0, parser.gap - 1, _PROBES, dtype=int)
    ]
    sort_backwards = sum(cardinality_ratios) > sum(
        1 / ratio for ratio in cardinality_ratios
    )
    directions = stage_table(
        contexts.groupBy("phrase").agg(sort_backwards.alias("backwards")), "crowd-sides"
    )
    prefix = F.expr("substring(bytes, 1, int(lead))")
    suffix = F.expr("substring(bytes, int(lead) + 1)")
    # Spark cannot reverse binary values. Reversing the hex string also swaps each byte's nibbles, which preserves equality.
    key = F.when(F.col("backwards"), F.unhex(F.reverse(F.hex(prefix)))).otherwise(
        suffix
    )
    keyed = contexts.join(directions, "phrase").withColumn("key", key)
    num_partitions = max(
        contexts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / _CONTEXTS_PER_RANGE),
    )
    sort_cols = ["phrase", "key"]
    return keyed.repartitionByRange(
        num_partitions, *sort_cols, "document", "start"
    ).sortWithinPartitions(*sort_cols)


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct(
        {
            "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
            "kept": pa.binary(),
        }
    )
    for texts, spans in batches:
        for row_slice in slice_texts_by_bytes(texts):
            yield pa.array(
                list(
                    map(_remove_spans, texts[row_slice].to_pylist(), spans[row_slice])
                ),
                result_type,
            )


def _remove_spans(
    text: bytes, spans: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent spans and return them with the remaining text."""
    if not spans.is_valid:
        return [], text
    starts, stops = (np.sort(bounds.to_numpy()) for bounds in spans.values.flatten())
    has_gap = starts[1:] > stops[:-1]
    starts, stops = (
        starts[np.append(True, has_gap)].tolist(),
        stops[np.append(has_gap, True)].tolist(),
    )
    return list(zip(starts, stops)), b"".join(
        text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
    )
