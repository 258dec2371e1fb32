"""Exact Jaccard similarity join over word shingles, using parity sketches.

Each shingle flips the sketch bit selected by its hash. Shared shingles cancel out, so the Hamming distance between two
sketches is at most the size of their sets' symmetric difference. The *budget* is the largest such difference that a
similar pair can have.

Sets are compared within bands of similar size. Each band splits the sketch into more blocks than any budget, so by the
pigeonhole principle a similar pair matches on a whole block. Specifically, it matches on one of the budget + 1 rarest
blocks of each set (prefix filtering), which keeps blocks from common passages out of the join. Blocks are sparse and
are stored as the XOR of their shingle hashes. Candidates must then pass the Hamming bound on the sketch folded to 1,024
bits, and are verified on their shingles. The filters have no false negatives; shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerspark.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    releasing_memory,
    split_words,
    slice_texts_by_bytes,
)
from ledgerspark.llm.buckets import SetComparison, cluster_bucket_members
from ledgerspark.llm.set_filters import PARITY_BITS, PARITY_WORDS, as_ratio
from ledgerspark.llm.shared_values import (
    PACKED_SCHEMA,
    count_shared_hashes,
    pack_hashes,
    choose_shard_count,
)
from ledgerspark.llm.staging import (
    document_key,
    prepare_for_python_workers,
    stage_table,
    unique_column_name,
)
from ledgerspark.operators.joins import IdBitmapFilter, join_summary
from ledgerspark.operators.layout import get_shuffle_partitions

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes of input text per batch of packed block hashes.
_PACKED_TEXT_BYTES = 4 * SLICE_BYTES

# Spark types of the features that a task can compute, keyed by `_ShingleSet` attribute name.
_FEATURE_TYPES = {
    "n_shingles": "bigint",
    "digest": "binary",
    "shingles": "array<bigint>",
    "outline": f"struct<size: bigint, {', '.join(f'{word}: bigint' for word in PARITY_WORDS)}>",
    "visits": "array<struct<visit: bigint, budget: bigint, filled: bigint>>",
    "blocks": "array<array<bigint>>",
}


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match criteria: two texts match if the Jaccard similarity of their word shingle sets is at least `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if self.shingle_words < 1:
            raise ValueError("a shingle needs a word")

    @cached_property
    def ratio(self) -> tuple[int, int]:
        return as_ratio(self.threshold)

    def budget(self, total_size: int) -> int:
        """Return the maximum symmetric difference of two matching sets whose sizes sum to `total_size`."""
        numerator, denominator = self.ratio
        return total_size * (denominator - numerator) // (denominator + numerator)


def find_similar_groups(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` and `component_size` (in rows).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes a single shingle.
    A null or blank text has an empty set and matches nothing. The component id is the lowest `doc_id` in the
    component; it is null only if all of them are. Other columns are ignored.
    """
    members = _assign_components(documents, similarity)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_summary(members, groups, ["group"]).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def deduplicate_similar_documents(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each group from `find_similar_groups`, with all columns.

    Rows with the same id and text are deduplicated to one. Rows in singleton groups are not shuffled.
    """
    members = stage_table(
        _assign_components(documents, similarity).select("document", "group"),
        "group-members",
    )
    groups = members.groupBy("group").agg(
        F.min("document").alias("keeper"), F.count("*").alias("size")
    )
    duplicates = stage_table(
        join_summary(members, groups.where("size > 1"), ["group"], "inner").drop(
            "group"
        ),
        "copies",
    )

    key_col = unique_column_name(documents, "key")
    ordinal_col = unique_column_name(documents, "ordinal")
    keyed = documents.withColumns(
        {key_col: document_key(), ordinal_col: document_key()["ordinal"]}
    )
    id_filter = IdBitmapFilter(
        duplicates.select(F.col("document.ordinal").alias(ordinal_col)), ordinal_col
    )
    keys_to_drop = (
        duplicates.where("document <> keeper")
        .select(F.col("document").alias(key_col))
        .distinct()
    )
    deduplicated = (
        id_filter.rows_inside(keyed)
        .dropDuplicates([key_col])
        .join(keys_to_drop, key_col, "left_anti")
    )
    return (
        id_filter.rows_outside(keyed)
        .unionByName(deduplicated)
        .drop(key_col, ordinal_col)
    )


def _assign_components(
    documents: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return each row's `document` key, `doc_id`, `n_shingles` and a `group` key for its connected component."""
    texts = prepare_for_python_workers(
        documents.select("doc_id", "text"), "doc_id"
    ).withColumn("document", document_key())
    features = stage_table(
        _compute_set_features(texts, similarity, "n_shingles", "digest", "visits"),
        "shingle-sets",
    )

    candidates = stage_table(
        _find_candidate_sets(texts, features, similarity), "hopeful-sets"
    )
    id_filter = IdBitmapFilter(candidates.select("document.ordinal"), "ordinal")
    texts = id_filter.rows_inside(texts.select("*", "document.ordinal")).drop("ordinal")
    sets = _compute_set_features(
        texts.join(candidates, "document", "left_semi").dropDuplicates(["document"]),
        similarity,
        *_FEATURE_TYPES,
    )
    sets = stage_table(
        sets.withColumn("node", F.monotonically_increasing_id()), "candidate-sets"
    )
    comparison = SetComparison(
        sets.withColumnRenamed("shingles", "content"),
        lambda left, right: F.size(F.array_intersect(left, right)),
        similarity.threshold,
    )
    labels = cluster_bucket_members(
        stage_table(_select_rarest_blocks(sets), "sketch-buckets"), comparison
    )
    labelled = sets.join(labels, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    return features.join(labelled, "digest", "left").selectExpr(
        "document",
        "doc_id",
        "n_shingles",
        "struct(component, IF(component IS NULL, digest, NULL), IF(n_shingles = 0, document, NULL)) AS `group`",
    )


def _explode_blocks(sets: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per set, band and block. Sets that match on a block get the same `bucket`."""
    bands = sets.selectExpr(*passthrough_cols, "inline(arrays_zip(visits, blocks))")
    blocks = bands.selectExpr(
        *passthrough_cols, "visits.*", "size(blocks) AS band", "blocks"
    )
    blocks = blocks.selectExpr(
        *passthrough_cols,
        "visit",
        "budget",
        "band",
        "posexplode(blocks) AS (position, parity)",
    )
    return blocks.selectExpr(
        *passthrough_cols,
        "visit",
        "budget",
        "xxhash64(band, position, parity) AS bucket",
    )


def _find_candidate_sets(
    texts: DataFrame, features: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return one `document` key for each distinct set that may have a match.

    A set with more unshared blocks than its budget cannot match any other. This prunes most of a corpus by counting
    alone, with no join on blocks. The shared blocks are counted because there are far fewer of them.
    """
    n_shards = choose_shard_count(
        features.agg(F.sum("n_shingles")).first()[0] or 0,
        get_shuffle_partitions(features),
    )
    shared_counts = stage_table(
        count_shared_hashes(_pack_block_hashes(texts, similarity, n_shards)),
        "shared-blocks",
    )
    # Each duplicate of a set contributes equally to both sides of the comparison.
    bands = features.select(F.inline("visits"), "digest", "document").groupBy(
        "visit", "digest"
    )
    bands = bands.agg(
        F.min("document").alias("document"), F.expr("sum(filled - budget) AS needed")
    )
    candidates = bands.join(
        shared_counts.toDF("visit", "shared"), "visit", "left"
    ).where("coalesce(shared, 0) >= needed")
    return candidates.select("document").distinct()


def _pack_block_hashes(
    texts: DataFrame, similarity: ShingleSimilarity, n_shards: int
) -> DataFrame:
    """Hash and pack each text's non-empty blocks, using `visit` (the id of the set and band) as the owner id."""

    @releasing_memory
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"], _PACKED_TEXT_BYTES):
                chunk_texts = batch["text"][chunk]
                sets = [
                    s
                    for subchunk in slice_texts_by_bytes(chunk_texts)
                    for s in _build_shingle_sets(chunk_texts[subchunk], similarity)
                ]
                sketches = [sketch for s in sets for sketch in s.blocks]
                band_entries = np.array(
                    [entry for s in sets for entry in s.visits], np.int64
                )
                owner_ids, _, n_filled = band_entries.reshape(-1, 3).T
                if n_filled.any():
                    parities = np.concatenate(sketches).view(np.uint64)
                    bands = np.repeat(
                        np.array([len(sketch) for sketch in sketches], np.uint64),
                        n_filled,
                    )
                    yield pack_hashes(
                        (parities[parities != 0] + bands) * _HASH_MULTIPLIER,
                        np.repeat(owner_ids, n_filled),
                        n_shards,
                    )

    return texts.select("text").mapInArrow(pack_batches, PACKED_SCHEMA)


def _select_rarest_blocks(sets: DataFrame) -> DataFrame:
    """Return the `bucket`s to probe for each `node`: the shared blocks among its budget + 1 rarest in each band."""
    blocks = _explode_blocks(sets, "node")
    # Force a sort-merge join: Spark estimates one row per set despite the explode, and would broadcast all the blocks.
    bucket_sizes = (
        blocks.groupBy("bucket")
        .agg(F.count("*").alias("sharers"))
        .where("sharers > 1")
        .hint("merge")
    )
    with_sizes = join_summary(blocks, bucket_sizes, ["bucket"]).fillna(1, "sharers")
    rarity_rank = F.row_number().over(
        Window.partitionBy("node", "visit").orderBy("sharers", "bucket")
    )
    return (
        with_sizes.withColumn("rarity", rarity_rank)
        .where("rarity <= budget + 1 AND sharers > 1")
        .select("bucket", "node")
    )


def _compute_set_features(
    texts: DataFrame, similarity: ShingleSimilarity, *feature_names: str
) -> DataFrame:
    """Replace the `text` column with the requested features of its shingle set."""
    schema = (
        texts.drop("text")
        .select(
            "*",
            *[
                F.lit(None).cast(_FEATURE_TYPES[name]).alias(name)
                for name in feature_names
            ],
        )
        .schema
    )
    arrow_types = {
        name: to_arrow_type(DataType.fromDDL(_FEATURE_TYPES[name]))
        for name in feature_names
    }

    @releasing_memory
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                sets = _build_shingle_sets(batch["text"][chunk], similarity)
                result = batch[chunk].drop_columns("text")
                for name, arrow_type in arrow_types.items():
                    result = result.append_column(
                        name, pa.array([getattr(s, name) for s in sets], arrow_type)
                    )
                yield result

    return texts.mapInArrow(extract_features, schema)


def _build_shingle_sets(
    texts: pa.Array, similarity: ShingleSimilarity
) -> list["_ShingleSet"]:
    words, counts = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text still yields a shingle and no shingle spans two texts.
    width = similarity.shingle_words
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words)) + width * np.repeat(np.arange(len(texts)), counts)] = (
        hashes[encoded.indices]
    )
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingles = (shingles + padded[shift : shift + len(shingles)]) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return [
        _ShingleSet(shingles[start : start + size], similarity)
        for start, size in zip(starts, sizes)
    ]


class _ShingleSet:
    """The distinct shingle hashes of one text, and its sketches."""

    def __init__(self, hashes: np.ndarray, similarity: ShingleSimilarity):
        hashes = np.sort(hashes.view(np.int64))
        self.shingles = np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
        self.n_shingles = len(self.shingles)
        self.digest = xxhash.xxh3_128_digest(self.shingles)
        self._similarity = similarity

    def _bands(self) -> Iterator[tuple[int, int]]:
        """Yield the block count and this set's budget for each size band in which it could have a match.

        Band b covers sizes up to 2^b, and a pair is compared in the band of its larger set. A band has about 1.5 times
        as many blocks as its largest budget, which leaves room to skip the most frequent ones.
        """
        if not self.n_shingles:
            return
        numerator, denominator = self._similarity.ratio
        max_match_size = self.n_shingles * denominator // numerator
        for band in range(
            (self.n_shingles - 1).bit_length(), (max_match_size - 1).bit_length() + 1
        ):
            n_blocks = self._similarity.budget(2 << band) * 3 // 2 + band + 1
            yield n_blocks, self._similarity.budget(
                self.n_shingles + min(max_match_size, 1 << band)
            )

    @property
    def visits(self) -> list[tuple[int, int, int]]:
        """One entry per band: an id for the (set, band) pair, the budget and the number of non-empty blocks."""
        return [
            (
                xxhash.xxh3_64_intdigest(self.digest, n_blocks) >> 1,
                budget,
                int(np.count_nonzero(sketch)),
            )
            for (n_blocks, budget), sketch in zip(self._bands(), self.blocks)
        ]

    @cached_property
    def blocks(self) -> list[np.ndarray]:
        """The sketch blocks for each band."""
        sketches = [np.zeros(n_blocks, np.int64) for n_blocks, _ in self._bands()]
        for sketch in sketches:
            np.bitwise_xor.at(sketch, self.shingles % len(sketch), self.shingles)
        return sketches

    @property
    def outline(self) -> tuple[int, ...]:
        """The set size and the sketch folded to a fixed bit width. Folding never increases the Hamming distance."""
        flip_counts = np.bincount(self.shingles % PARITY_BITS, minlength=PARITY_BITS)
        return self.n_shingles, *np.packbits(flip_counts & 1).view(np.int64)
