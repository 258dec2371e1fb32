"""Find benchmark items in training documents with MinHash containment search, using only DataFrame operations.

Containment is the fraction of an item's word shingles found in a document. Jaccard similarity is a poor proxy: an
item quoted in full in a book has a similarity near zero, so their fixed-length signatures would rarely match.
Sketch sizes therefore depend on set sizes (following Zhu et al., "LSH Ensemble", 2016):

* Items are partitioned by size. An item's MinHash sketch is its k smallest shingle hashes, where k is one more than
  the number of missing shingles allowed for the largest item in its partition.
* A partition's *hash cutoff* is the largest hash in its sketches. A document's sketch is its shingle hashes up to the
  cutoff, so it grows with the document.

A document that meets the containment threshold must have at least one of the k hashes, so joining the sketches
produces no false negatives. Candidates are then verified against the actual shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.set_filters import as_ratio
from ledgerspark.llm.staging import document_key, stage_table, unique_column_name
from ledgerspark.operators.joins import semi_join, union_all
from ledgerspark.operators.layout import repartition_small_input

# Maximum number of 8-byte hashes to broadcast. Above this, the join shuffles the document shingles.
MAX_BROADCAST_HASHES = 2_000_000
# Ratio of the largest to the smallest shingle count within a size partition.
_PARTITION_RATIO = 1.5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return one row per document and contained item: `doc_id`, `item_id`, `n_shingles`, `n_shared`, `containment`.

    `benchmark` has `item_id` and `text` columns. Words are runs of letters and digits; matching ignores case,
    punctuation and line breaks. Items shorter than one shingle must appear in full. Text that is null or has no words
    never matches. Rows with the same ID and text count once in both inputs, and null IDs are reported as null.
    Other columns are ignored.
    """
    return _find_benchmark_matches(documents, benchmark, threshold, shingle_words).drop(
        "document"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the documents matched by `find_contamination`, preserving all input columns."""
    join_key = unique_column_name(documents, "key")
    matches = _find_benchmark_matches(
        documents, benchmark, threshold, shingle_words
    ).select(F.col("document").alias(join_key))
    return documents.join(
        stage_table(matches.distinct(), "contaminated"),
        document_key() == F.col(join_key),
        "left_anti",
    )


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    numerator, denominator = as_ratio(threshold)
    items = stage_table(
        _sketch_benchmark_items(benchmark, threshold, shingle_words), "benchmark-items"
    )
    width_stats_df = items.groupBy("width").agg(
        F.max(F.array_max("sketch")), F.sum(F.size("sketch")), F.sum("n_shingles")
    )
    width_stats = width_stats_df.collect() or [(shingle_words, 0, 0, 0)]
    num_sketch_hashes, num_hashes = (
        sum(row[col_idx] for row in width_stats) for col_idx in (2, 3)
    )

    texts = repartition_small_input(
        documents.select("doc_id", "text"), "doc_id"
    ).withColumn("document", document_key())
    sketches = union_all(
        [
            _explode_shingles(texts, width).filter(F.col("hash") <= cutoff)
            for width, cutoff, *_ in width_stats
        ]
    )
    index = items.select("item", F.explode("sketch").alias("hash"))
    candidates = sketches.join(
        _broadcast_if_small(index, num_sketch_hashes), "hash"
    ).select("document", "doc_id", "item")
    candidates = stage_table(candidates.distinct(), "contamination-candidates")

    candidate_docs = semi_join(texts, candidates, ["document"])
    item_hashes = items.select(F.explode("hashes").alias("hash"))
    doc_shingles = union_all(
        [_explode_shingles(candidate_docs, width) for width, *_ in width_stats]
    )
    doc_shingles = doc_shingles.join(
        _broadcast_if_small(item_hashes, num_hashes), "hash", "left_semi"
    )
    item_shingles = candidates.join(items, "item").withColumn(
        "shingle", F.explode("shingles")
    )
    return (
        semi_join(item_shingles, doc_shingles, ["document", "shingle"])
        .groupBy("document", "doc_id", "item", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") * denominator >= F.col("n_shingles") * numerator)
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .drop("item")
    )


def _broadcast_if_small(hashes: DataFrame, count: int) -> DataFrame:
    return F.broadcast(hashes) if count <= MAX_BROADCAST_HASHES else hashes


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace `text` with `words`. The one-row explode blocks predicate pushdown, which would split the text twice."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return texts.withColumn("words", F.explode(F.array(words))).drop("text")


def _shingle_at(start: Column, width: int) -> Column:
    """Build the shingle of up to `width` words beginning at index `start` of the `words` column."""
    return F.concat_ws(
        " ", *[F.get("words", start + offset) for offset in range(width)]
    )


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle position in each text, with the `shingle` and its `hash`."""
    words = F.col("words")
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
    return (
        _with_words(texts)
        .withColumn("start", F.explode(starts))
        .withColumn("shingle", _shingle_at(F.col("start"), width))
        .select("document", "doc_id", "shingle", F.xxhash64("shingle").alias("hash"))
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each item's shingle `width`, distinct `shingles`, sorted `hashes`, and bottom-k `sketch`.

    The sketch size k depends on the item's size partition.
    """
    width, (numerator, denominator) = F.col("width"), as_ratio(threshold)
    starts = F.sequence(F.lit(0), F.size("words") - width)
    shingles = F.array_distinct(
        F.transform(starts, lambda start: _shingle_at(start, shingle_words))
    )
    size_partition = F.floor(F.log(_PARTITION_RATIO, "n_shingles"))
    max_shingles = F.ceil(F.pow(F.lit(_PARTITION_RATIO), size_partition + 1))
    max_missing = F.floor(max_shingles * (denominator - numerator) / denominator)
    return (
        _with_words(benchmark.select("item_id", "text").distinct())
        .filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .select(
            "item_id",
            "width",
            shingles.alias("shingles"),
            F.monotonically_increasing_id().alias("item"),
        )
        .withColumn("n_shingles", F.size("shingles").cast("long"))
        .withColumn(
            "hashes",
            F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle))),
        )
        .withColumn("sketch", F.slice("hashes", 1, (max_missing + 1).cast("int")))
    )
