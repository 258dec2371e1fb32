"""Output tables with atomic commits, so that an interrupted job never exposes a partial write.

Spark's overwrite mode deletes the old files before the new ones are complete. Here each write goes to a
new directory, then a small commit file listing the table's current directories is renamed into place.
Until then, readers see the previous version. Nothing is ever deleted; `Table.superseded_folders` lists
the directories that a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerspark.operators.joins import IdBitmapFilter, anti_join
from ledgerspark.sources.scratch import checkpoint

PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"
BATCHES = "batches"
WILDCARDS = "*?[]{}"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options.

    `long_rows` skips rebalancing before a write, for rows too large to shuffle just to improve file sizes.
    `headers` maps column names to the names stored in the files, where they differ.
    """

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    long_rows: bool = False
    headers: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet", {"compression": "zstd"})
# For rows that hold entire reports: flush small row groups early, because readers decode many rows at once.
PARQUET_LONG_ROWS = FileFormat(
    "parquet",
    {
        "parquet.block.size": str(16 << 20),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "4",
    },
    long_rows=True,
)


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)


def id_range_partition(
    id_column: str, width: int = 1 << 14, parts: int = 4096
) -> Column:
    """Return a partition expression that groups ids by range, so a batch of new ids affects few partitions."""
    return F.coalesce(F.expr(f"pmod({id_column} div {width}, {parts})"), F.lit(0))


class Table:
    """A file-based, single-writer table with atomic updates.

    `partition_by` is a non-null expression with bounded cardinality, such as a month. The table stores one
    partition per value, and an update rewrites only the affected partitions. Each write can commit
    `progress` metadata atomically with its data, so that a restarted job knows where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        file_format: FileFormat = PARQUET,
    ):
        if set(path) & set(WILDCARDS):
            raise ValueError(
                f"Spark would read {path} as a pattern; a table's path must have none of {WILDCARDS}"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self._part = None if partition_by is None else partition_by.cast("string")
        self._format = file_format
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._location(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._seen = _Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def progress(self) -> dict:
        """Return the progress metadata committed so far, with the latest value for each key."""
        return self._latest().progress

    def folders(self) -> dict[str, str]:
        """Return the current directory of each partition."""
        return {
            part: f"{self.path}/{folder}"
            for part, folder in self._latest().folders.items()
        }

    def superseded_folders(self) -> list[str]:
        """List directories from replaced or aborted writes. They can be deleted while no job is using the table."""
        in_use = set(self._latest().folders.values())
        parent_dirs = {folder.partition("/")[0] for folder in in_use} - in_use
        version_dirs = [
            name for name in self._names(f"{self.path}/v*-*") if name not in parent_dirs
        ]
        partition_dirs = [
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in self._names(f"{self.path}/{parent}/{PARTITION_COLUMN}=*")
        ]
        return sorted(
            f"{self.path}/{folder}"
            for folder in [*version_dirs, *partition_dirs]
            if folder not in in_use
        )

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        commit = self._latest()
        if commit.number == 0:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._read(commit, commit.folders if parts is None else parts)

    def replace(
        self,
        df: DataFrame,
        parts: Iterable[str] | None = None,
        progress: Mapping | None = None,
        sort_by: Sequence[str] = (),
    ) -> "Table":
        """Overwrite the whole table or, if `parts` is given, those partitions and any present in `df`.

        The DataFrame is not repartitioned; `sort_by` sorts rows within each file.
        """
        base = self._latest()
        replaced = set(base.folders if parts is None else parts)
        unchanged_dirs = {
            part: folder
            for part, folder in base.folders.items()
            if part not in replaced
        }
        return self._commit(
            base, df, {**unchanged_dirs, **self._write(base, df, sort_by)}, progress
        )

    def put(
        self, partition: str, df: DataFrame, progress: Mapping | None = None
    ) -> "Table":
        """Add or overwrite a named partition in a table that has no partition expression."""
        base = self._latest()
        return self._commit(
            base,
            df,
            {**base.folders, partition: self._write(base, df)[DEFAULT_PARTITION]},
            progress,
        )

    def append(self, batch_id: int, df: DataFrame) -> "Table":
        """Append a micro-batch to an unpartitioned table, skipping it if already written.

        A batch is committed by moving its completed directory under `batches/`, so the commit log does not grow.
        """
        base = self._latest()
        batch_path = self._location(f"{self.path}/{BATCHES}/{batch_id}")
        if not self._files.exists(batch_path):
            staging_path = self._location(
                f"{self.path}/{self._write(base, df)[DEFAULT_PARTITION]}"
            )
            if not (
                self._files.mkdirs(batch_path.getParent())
                and self._files.rename(staging_path, batch_path)
            ):
                raise RuntimeError(
                    f"batch {batch_id} could not be added to {self.path}"
                )
        if BATCHES not in base.folders:
            self._commit(base, df, {**base.folders, BATCHES: f"{BATCHES}/*"}, None)
        return self

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Mapping | None = None,
    ) -> "Table":
        """Rewrite the affected partitions of a partitioned table with `merge_fn(existing, changes)`."""
        if not self.exists():
            return self.replace(
                self.clustered(merge_fn(changes.limit(0), changes)), progress=progress
            )
        changes = checkpoint(changes)
        affected_parts = self.parts_of(changes)
        return self.replace(
            self.clustered(merge_fn(self.read(affected_parts), changes)),
            affected_parts,
            progress,
        )

    def refresh(
        self,
        df: DataFrame,
        keys_df: DataFrame | None = None,
        progress: Mapping | None = None,
        is_clustered: bool = False,
    ) -> "Table":
        """Replace the rows of a partitioned table that match `keys_df`, or all rows if it is None, with `df`.

        The columns of `keys_df` form the key, which must determine the partition. Keys in `keys_df` with no rows
        in `df` are deleted. Set `is_clustered` to skip shuffling `df` if each task already holds few table partitions.
        """
        if keys_df is None or not self.exists():
            return self.replace(
                df if is_clustered else self.clustered(df), progress=progress
            )
        affected_parts = self.parts_of(keys_df)
        if [dtype for _, dtype in keys_df.dtypes] == ["bigint"]:
            unchanged_df = IdBitmapFilter(keys_df, *keys_df.columns).rows_outside(
                self.read(affected_parts)
            )
        else:
            unchanged_df = anti_join(
                self.read(affected_parts), keys_df, keys_df.columns
            )
        if is_clustered:
            return self.replace(
                df.unionByName(self.clustered(unchanged_df)), affected_parts, progress
            )
        return self.replace(
            self.clustered(df.unionByName(unchanged_df)), affected_parts, progress
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], progress: Mapping | None = None
    ) -> "Table":
        """Upsert into a partitioned table, replacing existing rows that have the same non-null keys."""
        if not self.exists():
            return self.refresh(df, progress=progress)
        df = checkpoint(df)
        return self.refresh(df, df.select(*keys), progress)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        return [row[0] for row in df.select(self._part).distinct().collect()]

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition becomes one file and a large one is written by many tasks."""
        if self._format.long_rows:
            return df
        return (
            df.withColumn(PARTITION_COLUMN, self._part)
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def _read(self, commit: _Commit, parts: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.path}/{commit.folders[part]}"
            for part in parts
            if part in commit.folders
        ]
        reader = self.spark.read.format(self._format.name).options(
            **self._format.read_options
        )
        schema = StructType.fromJson(commit.schema)
        physical_fields = [
            StructField(self._header(column.name), column.dataType) for column in schema
        ]
        return (
            reader.schema(StructType(physical_fields)).load(paths).toDF(*schema.names)
        )

    def _header(self, column: str) -> str:
        return self._format.headers.get(column, column)

    def _write(
        self, base: _Commit, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> dict[str, str]:
        version_dir = f"v{base.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        partition_columns = [] if self._part is None else [PARTITION_COLUMN]
        if partition_columns:
            df = df.withColumn(PARTITION_COLUMN, self._part)
        if sort_by:
            df = df.sortWithinPartitions(*partition_columns, *sort_by)
        if self._format.headers:
            df = df.toDF(*map(self._header, df.columns))
        writer = df.write.format(self._format.name).options(
            **self._format.write_options
        )
        writer.partitionBy(*partition_columns).save(f"{self.path}/{version_dir}")
        if not partition_columns:
            return {DEFAULT_PARTITION: version_dir}
        partition_dirs = self._names(f"{self.path}/{version_dir}/{PARTITION_COLUMN}=*")
        return {
            unquote(name.partition("=")[2]): f"{version_dir}/{name}"
            for name in partition_dirs
        }

    def _commit(
        self,
        base: _Commit,
        df: DataFrame,
        folders: dict[str, str],
        progress: Mapping | None,
    ) -> "Table":
        commit = _Commit(
            base.number + 1,
            df.schema.jsonValue(),
            folders,
            {**base.progress, **(progress or {})},
        )
        temp_path = self._location(f"{self.path}/_commits/{uuid.uuid4().hex}.draft")
        commit_path = self._commit_file(commit.number)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(commit)).encode())
        finally:
            stream.close()
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise RuntimeError(f"another job changed {self.path} during this write")
        return self

    def _commit_file(self, version: int):
        return self._location(f"{self.path}/_commits/{version:012d}.json")

    def _latest(self) -> _Commit:
        """Return the latest commit. Once one is cached, probe for newer versions instead of listing the log."""
        commit_files = (
            () if self._seen.number else self._names(f"{self.path}/_commits/*.json")
        )
        version = max(
            [self._seen.number, *[int(name.partition(".")[0]) for name in commit_files]]
        )
        while self._files.exists(self._commit_file(version + 1)):
            version += 1
        if version > self._seen.number:
            stream = self._files.open(self._commit_file(version))
            try:
                self._seen = _Commit(**json.loads(bytes(stream.readAllBytes())))
            finally:
                stream.close()
        return self._seen

    def _names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._location(pattern)) or ()
        ]
