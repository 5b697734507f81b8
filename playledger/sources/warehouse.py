"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and is committed by a small version file that points readers to it. Readers never
see a partial write, an interrupted job leaves the table unchanged, and a job can read the table it is replacing.
Nothing is overwritten or deleted. If two jobs write to a table concurrently, the second to commit fails.

    <location>/<table>/versions/00000007.json
    <location>/<table>/rows-<id>/*.parquet                    a full table write
    <location>/<table>/rows-<id>/key_partition=<n>/*.parquet  partitions rewritten by a merge
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.files import FileSystem
from playledger.operators.joins import fits_broadcast_threshold
from playledger.operators.key_filter import split_by_keys
from playledger.operators.merge import upsert
from playledger.scratch import write_observed

PARTITION_BYTES = 256 << 20
MIN_FILE_BYTES = 4 << 20
_PARTITION_COLUMN = "key_partition"
# Hash partitions are evenly sized, so a small sample is enough to estimate the table size.
_PARTITION_SAMPLE_SIZE = 8


class MissingTable(LookupError):
    """Raised when a required table does not exist in the warehouse."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot, hash-partitioned by `keys`. `folders` has one path per partition, or None for an empty one."""

    number: int
    schema: str
    folders: Sequence[str | None]
    keys: Sequence[str] = ()
    notes: Mapping[str, object] = field(default_factory=dict)


class Warehouse:
    """Manages the tables under one location and the views published over them in this session."""

    def __init__(
        self, spark: SparkSession, location: str, partition_bytes: int = PARTITION_BYTES
    ):
        self.spark = spark
        self._files = FileSystem(spark, location)
        self.location = self._files.qualified(location)
        self._partition_bytes = partition_bytes
        self._views: dict[str, DataFrame] = {}
        self._numbers_seen: dict[str, int] = {}

    def tables(self) -> list[str]:
        """List the names of the stored tables."""
        return [
            name
            for name in self._files.names_in(self.location)
            if self.version_number(name)
        ]

    def exists(self, name: str) -> bool:
        return name in self._views or self.version_number(name) > 0

    def notes(self, table: str) -> Mapping[str, object]:
        """Return the commit metadata recorded since the table was last replaced, such as the latest load applied."""
        current = self._current(table)
        return current.notes if current else {}

    def read(self, name: str) -> DataFrame:
        """Read a view or the current snapshot of a table. Later writes do not affect the result."""
        if name in self._views:
            return self._views[name]
        version = self._required(name)
        return self._scan(version, range(len(version.folders)))

    def read_matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the given keys, pruning partitions if those columns are the table's merge keys."""
        version = self._required(table)
        df = self._scan(version, _find_partitions_for_keys(version, keys_df))
        if not fits_broadcast_threshold(keys_df):
            df, _ = split_by_keys(df, keys_df, keys_df.columns)
        return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register a temporary view for `read` and Spark SQL in this session, without materializing it."""
        df.createOrReplaceTempView(name)
        self._views[name] = df
        return df

    def attach(
        self,
        table: str,
        path: str,
        schema: str,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        qualified_path = FileSystem(self.spark, path).qualified(path)
        self.publish(
            table,
            TableVersion(
                self.version_number(table) + 1,
                schema,
                [qualified_path],
                notes=notes or {},
            ),
        )

    def adopt(self, table: str, source: "Warehouse") -> None:
        """Shallow-clone the current version of another warehouse's table. Its files are never copied or modified."""
        self.publish(
            table,
            replace(source._required(table), number=self.version_number(table) + 1),
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        notes: Mapping[str, object] | None = None,
        codec: str | None = None,
    ) -> int:
        """Replace the table's contents and return the row count. `codec` defaults to the session's setting."""
        return self._write_whole(
            table, self.version_number(table) + 1, df, notes, codec
        )

    def merge(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Upsert rows by non-null keys, creating the table or evolving its schema as needed; see `upsert`.

        Only the partitions affected by the batch are read and rewritten. When partitions exceed `partition_bytes`,
        the partition count is doubled until they fit, and that merge rewrites them all. Unchanged rows are only
        shuffled if their partition would otherwise have too many files.
        """
        current = self._current(table)
        if current is None:
            self._write_whole(table, 1, updates, notes)
            return
        num_partitions = self._partitions_needed(current)
        changed_keys = (
            updates.select(*keys)
            if replacing is None
            else updates.select(*keys).union(replacing.select(*keys))
        )
        affected_partitions = (
            _find_partitions_for_keys(current, changed_keys)
            if num_partitions == len(current.folders)
            else range(len(current.folders))
        )
        target_df = self._scan(current, affected_partitions)
        replaced_keys = (updates if replacing is None else replacing).select(*keys)
        if fits_broadcast_threshold(replaced_keys):
            unchanged_df = upsert(target_df, updates.limit(0), keys, replaced_keys)
            upserted_df = updates
        else:
            affected_df, unchanged_df = split_by_keys(target_df, replaced_keys, keys)
            upserted_df = upsert(affected_df, updates, keys, replaced_keys)
        if self._needs_gathering(
            current,
            keys,
            num_partitions,
            len(affected_partitions),
            len(target_df.inputFiles()),
        ):
            merged_df = _repartition_for_write(
                unchanged_df.unionByName(upserted_df, allowMissingColumns=True),
                keys,
                num_partitions,
            )
        else:
            merged_df = unchanged_df.unionByName(
                _repartition_for_write(upserted_df, keys, num_partitions),
                allowMissingColumns=True,
            )
        folders = dict(enumerate(current.folders)) | dict.fromkeys(affected_partitions)
        folders |= self._write_partitions(table, merged_df, keys, num_partitions)
        ordered_folders = [
            folders.get(partition_id) for partition_id in range(num_partitions)
        ]
        notes = {**current.notes, **(notes or {})}
        self.publish(
            table,
            TableVersion(
                current.number + 1,
                _nullable_ddl(merged_df),
                ordered_folders,
                list(keys),
                notes,
            ),
        )

    def publish(self, table: str, version: TableVersion) -> None:
        """Commit a version as the current one. This is the only step visible to readers."""
        self._files.create_text(
            self._version_file(table, version.number), json.dumps(asdict(version))
        )

    def superseded_folders(self, table: str) -> list[str]:
        """List the folders not referenced by the current version, for cleanup by a retention policy."""
        referenced = set(filter(None, self._required(table).folders))
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        folders = []
        for folder in self._subfolders(f"{self.location}/{table}", "rows-"):
            folders += (
                self._subfolders(folder, _PARTITION_COLUMN)
                if folder in referenced_parents
                else [folder]
            )
        return [folder for folder in folders if folder not in referenced]

    def new_folder(self, table: str) -> str:
        """Return a unique path for the data files of a new table version."""
        return f"{self.location}/{table}/rows-{uuid.uuid4().hex}"

    def _write_whole(
        self,
        table: str,
        version_no: int,
        df: DataFrame,
        notes: Mapping[str, object] | None,
        codec: str | None = None,
    ) -> int:
        folder = self.new_folder(table)
        row_count = write_observed(df, folder, codec=codec)["rows"]
        self.publish(
            table,
            TableVersion(version_no, _nullable_ddl(df), [folder], notes=notes or {}),
        )
        return row_count

    def _write_partitions(
        self, table: str, df: DataFrame, keys: Sequence[str], num_partitions: int
    ) -> dict[int, str]:
        """Write rows partitioned by key hash, and return the folder of each non-empty partition."""
        folder = self.new_folder(table)
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, _hash_partition_id(keys, num_partitions)
        )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        return {
            int(path.rpartition("=")[2]): path
            for path in self._subfolders(folder, _PARTITION_COLUMN)
        }

    def _needs_gathering(
        self,
        version: TableVersion,
        keys: Sequence[str],
        num_partitions: int,
        num_affected_partitions: int,
        num_files: int,
    ) -> bool:
        """Return whether a merge should compact its output: it writes a single partition or would create small files."""
        if num_affected_partitions <= 1 and num_partitions == len(version.folders):
            return True
        # If the merge keys change, every input file contains rows for every new partition.
        files_per_partition = (
            num_files / num_affected_partitions
            if list(keys) == list(version.keys)
            else num_files
        )
        return files_per_partition * MIN_FILE_BYTES > self._partition_bytes

    def _subfolders(self, folder: str, prefix: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._files.names_in(folder)
            if name.startswith(prefix)
        ]

    def _scan(self, version: TableVersion, partition_ids: Sequence[int]) -> DataFrame:
        folders = (version.folders[partition_id] for partition_id in partition_ids)
        return self.spark.read.schema(version.schema).parquet(*filter(None, folders))

    def _partitions_needed(self, version: TableVersion) -> int:
        non_empty_folders = list(filter(None, version.folders))
        sizes = [
            FileSystem(self.spark, folder).size(folder)
            for folder in non_empty_folders[:_PARTITION_SAMPLE_SIZE]
        ]
        table_bytes = sum(sizes) * len(non_empty_folders) / max(len(sizes), 1)
        num_partitions = len(version.folders)
        while num_partitions * self._partition_bytes < table_bytes:
            num_partitions *= 2
        return num_partitions

    def _current(self, table: str) -> TableVersion | None:
        version_no = self.version_number(table)
        return (
            TableVersion(
                **json.loads(
                    self._files.read_text(self._version_file(table, version_no))
                )
            )
            if version_no
            else None
        )

    def _required(self, table: str) -> TableVersion:
        current = self._current(table)
        if current is None:
            raise MissingTable(f"{self.location} has no table {table}")
        return current

    def version_number(self, table: str) -> int:
        """Return the current version number, or 0. Versions are listed only once, since streams add one per batch."""
        version_no = self._numbers_seen.get(table)
        if version_no is None:
            names = self._files.names_in(f"{self.location}/{table}/versions")
            version_no = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._files.exists(self._version_file(table, version_no + 1)):
            version_no += 1
        self._numbers_seen[table] = version_no
        return version_no

    def _version_file(self, table: str, version_no: int) -> str:
        return f"{self.location}/{table}/versions/{version_no:08}.json"


def _hash_partition_id(keys: Sequence[str], num_partitions: int) -> Column:
    """Compute the partition id. Keys are hashed as strings so that widening a numeric type does not change it."""
    return F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)), F.lit(num_partitions)
    )


def _repartition_for_write(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Rebalance rows by partition id to reduce the number of output files."""
    if num_partitions == 1:
        return df
    return (
        df.withColumn(_PARTITION_COLUMN, _hash_partition_id(keys, num_partitions))
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


def _find_partitions_for_keys(
    version: TableVersion, keys_df: DataFrame
) -> Sequence[int]:
    """Return the ids of the partitions that may contain any of the given keys."""
    num_partitions = len(version.folders)
    if num_partitions == 1 or keys_df.columns != list(version.keys):
        return range(num_partitions)
    return [
        partition_id
        for (partition_id,) in keys_df.select(
            _hash_partition_id(keys_df.columns, num_partitions)
        )
        .distinct()
        .collect()
    ]


def _nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
