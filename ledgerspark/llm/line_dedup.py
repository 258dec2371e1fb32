"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations.

1. Deduplicate identical lines, so a line that appears on every page costs no more than any other.
2. Compute a MinHash signature over all character shingles of each distinct line with one-permutation hashing (Li, Owen
   and Zhang, 2012): each shingle hash is assigned to one bin, and each bin keeps its minimum.
3. Treat lines that share an LSH band as candidates, and verify them by exact Jaccard similarity.
4. Group verified pairs into connected components with union-find, and keep only the earliest line of each component.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.buckets import SetComparison, cluster_bucket_members
from ledgerspark.llm.set_filters import PARITY_WORDS
from ledgerspark.llm.staging import (
    document_key,
    join_lookup,
    stage_table,
    unique_column_name,
)
from ledgerspark.operators.joins import semi_join, join_summary
from ledgerspark.operators.layout import get_shuffle_partitions

# Looking up a line's aggregation buffer costs as much as hashing a shingle, so batch several shingles per row.
_SHINGLES_PER_ROW = 4
# The low bits of a shingle hash select its bin; the remaining bits are its rank within that bin.
_BIN_BITS, _RANK_BITS = 16, 48
_BIN_MASK = 2**_BIN_BITS - 1
_RANK_MASK = 2**_RANK_BITS - 1
_DONOR_BINS = 5
# To detect skew, buckets are hashed into this many histogram cells per task.
_CELLS_PER_TASK = 16
# Maximum rows per task for a shuffle hash join. Larger inputs use a sort-merge join, which is slower but can spill.
_HASHED_ROWS = 2**20
# Columns that locate a line. Spark hashes and sorts top-level columns much faster than struct fields.
_DOCUMENT = ["ordinal", "text_hash"]
_PLACE = [*_DOCUMENT, "position"]


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for near-duplicate lines.

    A pair with similarity s becomes a candidate with probability 1 - (1 - s^band_rows)^bands. The defaults give
    99.5% at the threshold and over 99.99% for s >= 0.9. Lines under 25 characters fill few bins and reach 96 to 99%.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4


@dataclass(frozen=True)
class _Shingler:
    """Extracts shingles from a line, using a fixed-width encoding for constant-time access by offset."""

    width: int
    encoding: str = "UTF-32"
    step: int = 4

    def last_start(self, chars: Column) -> Column:
        return F.greatest(F.length(chars) - self.width * self.step, F.lit(0)) + 1

    def hash_at(self, chars: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(chars, start, self.width * self.step))

    def hashes(self, line: Column) -> Column:
        """Hash every shingle. The encoded line is bound to a lambda variable because a column is copied on each use."""

        def hash_shingles(chars: Column) -> Column:
            starts = F.sequence(F.lit(1), self.last_start(chars), F.lit(self.step))
            return F.transform(starts, lambda start: self.hash_at(chars, start))

        return F.transform(F.array(F.encode(line, self.encoding)), hash_shingles)[0]

    def common(self, left: Column, right: Column) -> Column:
        return F.size(F.array_intersect(self.hashes(left), self.hashes(right)))


def remove_repeated_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from each row's `text`, and add `n_lines` (the original count) and `n_lines_removed`.

    Lines are split on line feeds. Each duplicate cluster keeps its first line, ordered by `doc_id` (nulls last) and
    then position. Blank lines are always kept. Lines shorter than a shingle match only exact duplicates. Null text
    stays null and has zero lines. Rows with the same id and text count as one document and get the same result. Other
    columns are preserved unless an output column has the same name.
    """
    texts = documents.select(document_key().alias("document"), "text").select(
        "document.*", "text"
    )
    retained = _find_retained_positions(texts, similarity)
    joined, positions_col = join_lookup(
        documents, document_key(), stage_table(retained, "kept-lines")
    )

    lines_col = unique_column_name(documents, "lines")
    lines = F.col(lines_col)
    all_positions = F.sequence(F.lit(0), F.array_size(lines_col) - 1)
    removal_candidates = F.array_except(
        all_positions, F.coalesce(positions_col, F.array())
    )
    deduped_text = F.array_join(
        F.transform(
            F.array_except(all_positions, positions_col), lambda pos: lines[pos]
        ),
        "\n",
    )
    return (
        joined.withColumn(lines_col, F.split("text", "\n"))
        .withColumn(
            positions_col,
            F.filter(removal_candidates, lambda pos: _is_nonblank(lines[pos])),
        )
        .withColumn(
            "text",
            F.when(F.array_size(positions_col) > 0, deduped_text).otherwise(
                F.col("text")
            ),
        )
        .withColumn("n_lines", F.coalesce(F.array_size(lines), F.lit(0)).cast("long"))
        .withColumn(
            "n_lines_removed",
            F.coalesce(F.array_size(positions_col), F.lit(0)).cast("long"),
        )
        .drop(lines_col, positions_col)
    )


def _is_nonblank(line: Column) -> Column:
    """Check for non-whitespace content. For most lines the first character is enough, which skips the regex."""
    return (line >= "!") | line.rlike(r"\S")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its document key and position."""
    lines = texts.select(
        *_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    return lines.filter(_is_nonblank(F.col("line")))


def _find_retained_positions(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per document key, the positions of lines that are the earliest in their connected component."""
    banded = _bands(_explode_lines(texts), similarity).withColumn(
        "node", F.monotonically_increasing_id()
    )
    banded = stage_table(banded, "line-bands")
    members = stage_table(
        _find_bucket_collisions(banded, similarity.bands), "line-buckets"
    )

    nodes = banded.select("node", *_PLACE)
    shingler = _Shingler(similarity.shingle_chars)
    candidates = stage_table(
        _attach_line_text(semi_join(nodes, members, ["node"]), texts), "line-candidates"
    )
    sketches = stage_table(_sketch_lines(candidates, shingler), "line-outlines")
    comparison = SetComparison(sketches, shingler.common, similarity.threshold)

    clustered = candidates.join(
        cluster_bucket_members(members, comparison), "node", "left"
    )
    clustered = clustered.select(
        F.struct(*_PLACE).alias("place"),
        F.coalesce("component", "node").alias("component"),
    )
    first_occurrences = clustered.groupBy("component").agg(
        F.min("place").alias("first")
    )
    duplicates = (
        join_summary(clustered, first_occurrences, ["component"])
        .filter("place > first")
        .select("place.*")
    )
    locations = nodes.drop("node").unionByName(
        duplicates.withColumnRenamed("position", "later"), allowMissingColumns=True
    )
    retained_positions = F.array_except(
        F.collect_list("position"), F.collect_list("later")
    )
    # A document's lines are spread across all tasks, so map-side aggregation would not reduce the shuffle.
    retained = (
        locations.repartition(*_DOCUMENT)
        .groupBy(*_DOCUMENT)
        .agg(retained_positions.alias("positions"))
    )
    return retained.select(F.struct(*_DOCUMENT).alias("document"), "positions")


def _bands(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's first location and the hashed LSH `bands` of its MinHash signature.

    Exact deduplication partitions lines by a 128-bit digest. Shingles are then generated and aggregated in a single
    codegen loop, and are never materialised or shuffled. The digest is the only grouping key in that loop.
    """
    digest = [
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(["high", "low"])
    ]
    distinct = lines.groupBy(*digest).agg(
        F.min(F.struct(*_PLACE)).alias("place"), F.first("line").alias("line")
    )
    # UTF-16 halves the bytes to hash. The rare surrogate pairs produce a few extra, shorter shingles.
    chars = F.col("chars")
    last_start = F.col("last")
    shingler = _Shingler(similarity.shingle_chars, "UTF-16BE", 2)
    num_bins = similarity.bands * similarity.band_rows
    starts = [F.col("start") + i * shingler.step for i in range(_SHINGLES_PER_ROW)]
    hashes = {
        f"shingle_{i}": _pack_bin_and_rank(
            shingler.hash_at(chars, F.least(start, last_start)), num_bins
        )
        for i, start in enumerate(starts)
    }
    shingles = (
        distinct.select(
            "high", "low", "place.*", F.encode("line", shingler.encoding).alias("chars")
        )
        .withColumn("last", shingler.last_start(chars))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(1), last_start, F.lit(_SHINGLES_PER_ROW * shingler.step)
                )
            ),
        )
        .withColumns(hashes)
        .withColumn(
            "bins_hit",
            F.expr(
                " | ".join(
                    f"shiftleft(1L, int({name} >> {_RANK_BITS}))" for name in hashes
                )
            ),
        )
    )
    location_aggs = [
        F.expr(f"min({name}) FILTER (WHERE start = 1) AS {name}") for name in _PLACE
    ]
    bin_mins = {
        f"least_{i}": _min_rank_in_bin(list(hashes), i, num_bins)
        for i in range(num_bins)
    }
    line_min = F.min(
        F.least(*[F.col(name).bitwiseAND(_RANK_MASK) for name in hashes])
    ).alias("overall")
    ranks = shingles.groupBy("high", "low").agg(
        *location_aggs, line_min, *[rank.alias(name) for name, rank in bin_mins.items()]
    )
    signature = _densify_signature(list(bin_mins), "overall")
    bands = [
        F.xxhash64(F.lit(band), *signature[band :: similarity.bands])
        for band in range(similarity.bands)
    ]
    return ranks.select(*_PLACE, F.array(*bands).alias("bands"))


def _pack_bin_and_rank(shingle_hash: Column, num_bins: int) -> Column:
    """Pack a hash's bin index into the high bits of a long and its rank into the low bits."""
    bin_index = F.shiftright(shingle_hash.bitwiseAND(_BIN_MASK) * num_bins, _BIN_BITS)
    rank = F.shiftrightunsigned(shingle_hash, _BIN_BITS).bitwiseXOR(
        2 ** (_RANK_BITS - 1)
    )
    return F.shiftleft(bin_index, _RANK_BITS).bitwiseOR(rank)


def _min_rank_in_bin(shingles: list[str], number: int, num_bins: int) -> Column:
    """Aggregate the minimum rank in bin `number`, or null if it is empty. Each row updates only the bins it hits.

    XOR with the bin index makes this bin's shingles sort below all others, which avoids a per-shingle bin check.
    """
    xor_exprs = ", ".join(f"{name} ^ {number << _RANK_BITS}L" for name in shingles)
    min_rank = F.expr(
        f"min(least({xor_exprs})) FILTER (WHERE bins_hit & shiftleft(1L, {number}) <> 0)"
    )
    # Bins 64 apart share a bitmask bit, so an empty bin can pick up a shingle from the other.
    return F.when(min_rank <= _RANK_MASK, min_rank) if num_bins > 64 else min_rank


def _densify_signature(bin_min_cols: list[str], line_min_col: str) -> list[Column]:
    """Build a signature with no empty bins from the per-bin and whole-line minimum rank columns.

    Short lines leave bins empty. These are filled from a fixed random sequence of other bins (Shrivastava, 2017), so
    two lines still match at each signature position with probability equal to their similarity.
    """
    rng = random.Random(len(bin_min_cols))
    return [
        F.coalesce(name, *rng.choices(bin_min_cols, k=_DONOR_BINS), line_min_col)
        for name in bin_min_cols
    ]


def _find_bucket_collisions(banded: DataFrame, bands: int) -> DataFrame:
    """Return a (`node`, `bucket`) row for each band that a line shares with another line.

    Nearly all buckets hold one line, so counting them would double the shuffle volume. A self-join lets both sides
    reuse one shuffle instead. Buckets are counted only in skewed cells, which exceed the average rows per task.
    """
    members = banded.select("node", F.explode("bands").alias("bucket"))
    num_partitions = get_shuffle_partitions(banded)
    cell = F.pmod("bucket", F.lit(_CELLS_PER_TASK * num_partitions))
    rows_per_task = bands * banded.count() / num_partitions
    # Safe to collect: there are always fewer skewed cells than partitions.
    skewed_cells = (
        members.groupBy(cell.alias("cell"))
        .count()
        .filter(F.col("count") > rows_per_task)
        .collect()
    )
    is_skewed = cell.isin([row.cell for row in skewed_cells])

    skewed_members = members.filter(is_skewed)
    regular_members = members.filter(~is_skewed)
    shared_buckets = (
        skewed_members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    join_condition = F.expr("a.bucket = b.bucket AND a.node <> b.node")
    right = regular_members.alias("b").hint(
        "shuffle_hash" if rows_per_task <= _HASHED_ROWS else "merge"
    )
    collisions = regular_members.alias("a").join(right, join_condition, "left_semi")
    return collisions.union(
        join_summary(skewed_members, shared_buckets, ["bucket"], "left_semi")
    )


def _attach_line_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `line` text to each node. Only texts that contain a node are split, and each only once."""

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line_ref: line_ref.withField("line", lines[line_ref["position"]]),
        )

    line_refs = nodes.groupBy(*_DOCUMENT).agg(
        F.collect_list(F.struct("node", "position")).alias("wanted")
    )
    matched_texts = join_summary(texts, line_refs.hint("merge"), _DOCUMENT, "inner")
    extracted_lines = F.transform(F.array(F.split("text", "\n")), extract_lines)[0]
    return matched_texts.select(*_DOCUMENT, F.inline(extracted_lines)).dropDuplicates(
        ["node"]
    )


def _sketch_lines(lines: DataFrame, shingler: _Shingler) -> DataFrame:
    """Return each line as `content`, with the size and parity sketch of its shingle set as `outline`."""
    lines = lines.repartition("node").select("node", F.col("line").alias("content"))
    shingles = (
        lines.select(
            "node",
            F.array_distinct(shingler.hashes(F.col("content"))).alias("shingles"),
        )
        .select("node", F.explode_outer("shingles").alias("shingle"))
        .withColumn("word", F.pmod("shingle", F.lit(len(PARITY_WORDS))))
        .withColumn(
            "bit", F.expr("shiftleft(1L, int(shiftrightunsigned(shingle, 58)))")
        )
    )
    parity_aggs = [
        F.expr(f"bit_xor(bit) FILTER (WHERE word = {word})")
        for word in range(len(PARITY_WORDS))
    ]
    parity_aggs = [
        F.coalesce(bits, F.lit(0)).alias(name)
        for bits, name in zip(parity_aggs, PARITY_WORDS)
    ]
    sketches = shingles.groupBy("node").agg(
        F.struct(F.count("*").alias("size"), *parity_aggs).alias("outline")
    )
    return lines.join(sketches, "node")
