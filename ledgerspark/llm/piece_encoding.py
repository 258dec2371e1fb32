"""SentencePiece encoding and decoding, with a max-plus parallel scan for oversized documents.

A regular document is encoded as a single chunk within its partition. An oversized document is distributed across
the cluster (see `piece_lattice` for terminology):

1. Split it into chunks at fixed offsets, which also works for text without spaces.
2. Compute each chunk's transfer matrix between the states at its start and end boundaries.
3. Combine the document's matrices (a few dozen numbers per chunk) associatively to resolve the state at each boundary.
4. Backtrace each chunk independently between its two states, and concatenate the token ids in order.
"""

import base64
import json
import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import releasing_memory, slice_texts_by_bytes
from ledgerspark.llm.piece_lattice import Lattice, find_best_entry_states
from ledgerspark.llm.piece_vocabulary import SPACE, PieceVocabulary
from ledgerspark.llm.staging import (
    document_key,
    prepare_for_python_workers,
    join_lookup,
    stage_table,
)
from ledgerspark.operators.layout import get_shuffle_partitions


def encode_documents(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    giant_bytes: int = 1 << 16,
    chunk_chars: int = 4096,
) -> DataFrame:
    """Tokenise each row's `text`, adding `token_ids` (without BOS or EOS tokens) and their count `n_tokens`.

    The ids match the SentencePiece library regardless of chunking, except that a unigram model may break ties between
    equally likely paths differently. Empty text gives an empty array and null text gives null. Duplicate rows are
    kept. Other columns are preserved unless an output column has the same name.
    """
    if chunk_chars < 2 * max(map(len, vocabulary.ids)):
        raise ValueError("a chunk must be at least twice as long as the longest piece")
    load_lattice = _make_lattice_loader(Lattice(vocabulary))
    is_oversized = F.coalesce(F.octet_length("text") > giant_bytes, F.lit(False))
    regular = prepare_for_python_workers(documents.filter(~is_oversized), "text")
    ids = _encode_best_path(F.make_valid_utf8("text"), load_lattice, normalize=True)
    regular = regular.withColumn("token_ids", F.when(F.col("text").isNotNull(), ids))

    oversized = documents.filter(is_oversized)
    oversized, ids_col = join_lookup(
        oversized,
        document_key(),
        _encode_oversized_documents(oversized, vocabulary, load_lattice, chunk_chars),
    )
    oversized = oversized.withColumn("token_ids", F.col(ids_col)).drop(ids_col)
    encoded = regular.union(oversized)
    if not vocabulary.byte_ids:
        encoded = encoded.withColumn(
            "token_ids",
            _collapse_unknown_runs(F.col("token_ids"), vocabulary.unknown_id),
        )
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    )


def decode_ids(token_ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of token ids to text with a lookup inside the JVM. Null input returns null.

    Control ids are skipped. Unknown, null and out-of-range ids decode to " ⁇ ", and invalid UTF-8 to U+FFFD. A
    round trip returns the text as normalised by the model, so a literal "▁" becomes a space.
    """
    lookup_json = json.dumps(
        [base64.b64encode(piece_bytes).decode() for piece_bytes in vocabulary.spellings]
    )
    piece_lookup = F.from_json(F.lit(lookup_json), "array<binary>").cast(
        "array<string>"
    )
    unknown_piece = F.lit(vocabulary.spellings[vocabulary.unknown_id].decode())
    pieces = F.transform(
        token_ids,
        lambda token_id: F.coalesce(F.get(piece_lookup, token_id), unknown_piece),
    )
    text = F.make_valid_utf8(F.array_join(pieces, ""))
    return (
        F.regexp_replace(text, r"\A ", "")
        if vocabulary.normalizer()("a").startswith(SPACE)
        else text
    )


def _make_lattice_loader(lattice: Lattice) -> Callable[[], Lattice]:
    """Return a loader for a task-local copy of the lattice, which is freed along with its caches when the task ends."""
    payload = zlib.compress(cloudpickle.dumps(lattice), level=1)
    return lambda: pickle.loads(zlib.decompress(payload))


def _encode_best_path(
    text: Column, load_lattice: Callable[[], Lattice], normalize: bool
) -> Column:
    @releasing_memory
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = load_lattice()
        preprocess = lattice.vocabulary.normalizer() if normalize else list
        for batch in batches:
            for batch_slice in slice_texts_by_bytes(batch):
                yield lattice.encode(
                    preprocess(batch[batch_slice].fill_null("").to_pylist())
                )

    return F.arrow_udf(encode, "array<int>")(text)


def _collapse_unknown_runs(ids: Column, unknown_id: int) -> Column:
    return F.filter(
        ids,
        lambda token_id, i: (token_id != unknown_id)
        | ~F.get(ids, i - 1).eqNullSafe(unknown_id),
    )


def _encode_oversized_documents(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    load_lattice: Callable[[], Lattice],
    chunk_chars: int,
) -> DataFrame:
    """Encode oversized documents in parallel chunks, returning the token ids for each `document` key."""
    texts = documents.select(
        document_key().alias("document"), F.make_valid_utf8("text").alias("text")
    )
    chunks = _split_into_chunks(
        texts.dropDuplicates(["document"]), vocabulary, chunk_chars
    )
    chunks = stage_table(
        chunks.repartition(get_shuffle_partitions(chunks), "document", "chunk"),
        "chunks",
    )

    @releasing_memory
    def compute_matrices(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        lattice = load_lattice()
        result_type = pa.struct(
            {"backs": pa.list_(pa.int64()), "weights": pa.list_(pa.float64())}
        )
        for columns in batches:
            for batch_slice in slice_texts_by_bytes(columns[0]):
                matrices = lattice.transfer_matrices(
                    list(zip(*[column[batch_slice].to_pylist() for column in columns]))
                )
                yield pa.array(
                    [(lookbacks, matrix.ravel()) for lookbacks, matrix in matrices],
                    result_type,
                )

    matrix = F.arrow_udf(
        compute_matrices, "struct<backs: array<bigint>, weights: array<double>>"
    )("text", "cut", "next_cut")
    matrices = chunks.select("document", "chunk", matrix.alias("matrix"))
    schema = f"document {chunks.schema['document'].dataType.simpleString()}, chunk bigint, back int, next_back int"
    states = matrices.groupBy("document").applyInArrow(
        _resolve_chunk_boundaries, schema
    )

    aligned_text = F.expr(
        "substring(text, cut - back + 1, next_cut - next_back - cut + back)"
    )
    ids = _encode_best_path(aligned_text, load_lattice, normalize=False).alias("ids")
    encoded_chunks = chunks.join(states, ["document", "chunk"]).select(
        "document", F.struct("chunk", ids).alias("part")
    )
    return encoded_chunks.groupBy("document").agg(
        F.flatten(F.sort_array(F.collect_list("part"))["ids"])
    )


def _split_into_chunks(
    texts: DataFrame, vocabulary: PieceVocabulary, chunk_chars: int
) -> DataFrame:
    """Normalise `text` and split it into chunks spanning `cut` to `next_cut`.

    Each chunk extends into its neighbours by the maximum piece length. The last chunk includes the remainder.
    """
    overlap = max(map(len, vocabulary.ids))

    @releasing_memory
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = vocabulary.normalizer()
        for batch in batches:
            for row_index, raw_text in enumerate(batch["text"]):
                text = normalize(raw_text.as_py())
                chunk_ids = np.arange(max(1, len(text) // chunk_chars))
                boundaries = np.append(chunk_ids * chunk_chars, len(text))
                starts = np.maximum(boundaries[:-1] - overlap, 0)
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(
                            np.full(len(chunk_ids), row_index)
                        ),
                        "chunk": chunk_ids,
                        "cut": (boundaries[:-1] - starts).astype(np.int32),
                        "next_cut": (boundaries[1:] - starts).astype(np.int32),
                        "text": [
                            text[start : end + overlap]
                            for start, end in zip(starts, boundaries[1:])
                        ],
                    }
                )

    key_type = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(
        split_documents,
        f"document {key_type}, chunk bigint, cut int, next_cut int, text string",
    )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return how many characters each chunk's start and end must move back to align with tokens on the best path."""
    chunks = chunks.sort_by("chunk")
    lookbacks, weights = (
        field.to_numpy(zero_copy_only=False)
        for field in chunks["matrix"].combine_chunks().flatten()
    )
    states = find_best_entry_states(
        [
            matrix.reshape(len(offsets), -1)
            for offsets, matrix in zip(lookbacks, weights)
        ]
    )
    best_lookbacks = np.array(
        [*[offsets[state] for offsets, state in zip(lookbacks, states)], 0], np.int32
    )
    columns = [
        chunks["document"],
        chunks["chunk"],
        best_lookbacks[:-1],
        best_lookbacks[1:],
    ]
    return pa.table(columns, names=["document", "chunk", "back", "next_back"])
