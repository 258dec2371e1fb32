"""Count the 64-bit hashes that each owner shares with another owner, without creating a Spark row per hash.

Tasks call `pack_hashes` to emit one row per shard, then `count_shared_hashes` shuffles by shard and sorts each one.
Hashes are pre-aggregated map-side, so a very frequent hash does not skew its shard. Within a shard, hashes are
compared on only 32 bits, so collisions can cause a slight overcount, but never an undercount.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import binary_array, flatten_bytes, lengths_to_offsets

PACKED_SCHEMA = "shard bigint, keys binary, owners binary, weights binary"
_ARRAY_DTYPES = {"keys": np.uint32, "owners": np.int64, "weights": np.uint32}
_HASHES_PER_SHARD = 1 << 20
_SHARDS_PER_TASK = 4
_HALF_HASH_BITS = np.uint64(32)
# A hash with multiple owners in one task gets a sentinel owner. Those owners' counts are emitted under a reserved key.
_SEVERAL_OWNERS, _SETTLED_KEY = -1, 0


def choose_shard_count(num_hashes: int, num_tasks: int) -> int:
    """Choose enough shards to keep per-shard sort memory low and balance the load across tasks."""
    return max(_SHARDS_PER_TASK * num_tasks, math.ceil(num_hashes / _HASHES_PER_SHARD))


def pack_hashes(
    hashes: np.ndarray, owners: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Pack one or more unsigned hashes and their owners into `PACKED_SCHEMA` rows. Owner IDs must be non-negative."""
    order, first_idx, run_lengths, is_shared = _find_key_runs(hashes, owners)
    shared_owners, shared_counts = np.unique(
        owners[order[np.repeat(is_shared, run_lengths)]], return_counts=True
    )
    hashes = np.concatenate(
        [
            hashes[first_idx],
            shared_owners.view(np.uint64) << _HALF_HASH_BITS | np.uint64(_SETTLED_KEY),
        ]
    )
    columns = {
        "keys": hashes,
        "owners": np.concatenate(
            [np.where(is_shared, _SEVERAL_OWNERS, owners[first_idx]), shared_owners]
        ),
        "weights": np.concatenate([run_lengths, shared_counts]),
    }
    shard_ids = (
        (hashes >> _HALF_HASH_BITS) * np.uint64(num_shards) >> _HALF_HASH_BITS
    ).view(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    shard_sizes = np.bincount(shard_ids)
    packed = {"shard": np.flatnonzero(shard_sizes)}
    for name, dtype in _ARRAY_DTYPES.items():
        values = columns[name].astype(dtype, copy=False)[order]
        packed[name] = binary_array(
            values, lengths_to_offsets(shard_sizes[shard_sizes > 0]) * values.itemsize
        )
    return pa.record_batch(packed)


def count_shared_hashes(packed_df: DataFrame) -> DataFrame:
    """Count `shared` hashes per `owner`, including repeated occurrences. Owners with no shared hashes are omitted."""
    counts_df = packed_df.groupBy("shard").applyInArrow(
        _count_shared_in_shard, "owner bigint, shared bigint"
    )
    return counts_df.groupBy("owner").agg(F.sum("shared").alias("shared"))


def _count_shared_in_shard(shard: pa.Table) -> pa.Table:
    keys, owners, weights = (
        flatten_bytes(shard[name].combine_chunks())[0].view(dtype)
        for name, dtype in _ARRAY_DTYPES.items()
    )
    order, first_idx, run_lengths, is_shared = _find_key_runs(keys, owners)
    shared_idx = order[
        np.repeat(is_shared | (keys[first_idx] == _SETTLED_KEY), run_lengths)
    ]
    shared_idx = shared_idx[owners[shared_idx] != _SEVERAL_OWNERS]
    shared_owners, inverse = np.unique(owners[shared_idx], return_inverse=True)
    return pa.table(
        {
            "owner": shared_owners,
            "shared": np.bincount(inverse, weights[shared_idx]).astype(np.int64),
        }
    )


def _find_key_runs(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort the keys and find runs of equal values.

    Returns the sort order and, per run, its first element's input index, its length and whether it has multiple owners.
    """
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    is_shared = np.zeros(len(run_starts), bool)
    owner_changes = np.flatnonzero(
        (keys[1:] == keys[:-1]) & (owners[1:] != owners[:-1])
    )
    is_shared[np.searchsorted(run_starts, owner_changes, "right") - 1] = True
    return order, order[run_starts], np.diff(run_starts, append=len(keys)), is_shared
