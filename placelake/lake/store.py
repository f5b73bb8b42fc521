"""Versioned Parquet tables that can be overwritten during reads and that tolerate interrupted writes.

Every write is a regular Spark write to a new revision folder::

    <root>/<layer>/<table>/revision=00000007[.added][-<delivery>]/[<partition>=<value>/]part-*.parquet

Readers use the latest committed revision, meaning one with Spark's ``_SUCCESS`` marker. For partitioned tables this
is resolved per partition. An ``.added`` revision is an append and does not supersede earlier revisions. Each table
supports only one writer at a time.
"""

import dataclasses
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from placelake.lake.folders import Folder
from placelake.lake.raw_content import read_parquet, get_write_options
from placelake.lake.scratch import create_scratch_folder
from placelake.session import empty_df

# With one append every 30 minutes, a partition is compacted about once a day.
MAX_ADDITIONS = 48
# Jobs that expire revisions while running retain them for this many writes so that active readers can finish.
RETAINED_WRITES = 2

_REVISION_PATTERN = re.compile(
    r"revision=(?P<number>\d{8})(?P<added>\.added)?(?:-(?P<delivery>.+))?"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
_EXPIRED = "_expired_deliveries"
_NOTE = "_NOTE"
_KEPT = "_KEPT"


@dataclass(frozen=True)
class Table:
    """A table's location, schema and partitioning. Unpartitioned tables are overwritten in full.

    Set at most one of ``partition_by`` (one partition per column value), ``daily_by`` (one partition per date of a
    timestamp column) and ``bucket_by`` (SQL keys hashed into buckets). For tables with appended changes, ``fold`` is
    the merge-on-read function that reduces multiple revisions to the current rows. Its input includes a ``revision``
    column.
    """

    layer: str
    name: str
    schema: str
    partition_by: str | None = None
    daily_by: str | None = None
    bucket_by: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    @property
    def is_partitioned(self) -> bool:
        return bool(self.partition_by or self.daily_by or self.bucket_by)


# Revisions written by this process, keyed by lake root and table. The process never deletes any others.
_own_revisions: dict[str, dict[Table, set[str]]] = defaultdict(lambda: defaultdict(set))


@dataclass(frozen=True)
class Lake:
    """A collection of tables under one root, which may be any Hadoop URI.

    ``buckets`` sets the bucket count for new bucketed tables and defaults to one per cluster core. A table's count is
    fixed once it is created. With more buckets, a small merge rewrites a smaller fraction of the table.
    """

    spark: SparkSession
    root: str
    buckets: int | None = None
    delivery: str | None = None
    next_note: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "lake").uri)

    def once(self, delivery: str) -> "Lake":
        """Return a view of this lake with idempotent writes: each table accepts one write per ``delivery`` ID.

        The ID is part of the revision folder name, so it is committed atomically with the data.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", delivery):
            raise ValueError(
                f"a delivery is named with letters, digits, '_', '.' and '-', not {delivery!r}"
            )
        return dataclasses.replace(self, delivery=delivery)

    def noting(self, text: str) -> "Lake":
        """Return a view of this lake that commits ``text`` as the ``note`` of each write, including empty writes."""
        return dataclasses.replace(self, next_note=text)

    def folder(self, table: Table) -> Folder:
        return Folder(self.spark, self.root) / table.layer / table.name

    def checkpoint_location(self, job: str) -> str:
        """Return a stream's checkpoint path, stored alongside the tables because the two must stay consistent."""
        return (Folder(self.spark, self.root) / "checkpoints" / job).uri

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed revision."""
        return self._newest(table) is not None

    def note(self, table: Table) -> str | None:
        """Return the note committed with the table's latest revision, if any."""
        latest_revision = self._newest(table)
        return latest_revision and latest_revision.read_text(_NOTE)

    def is_kept(self, table: Table) -> bool:
        """Return whether the latest revision was retained because ``publish_guarded`` skipped an empty input."""
        latest_revision = self._newest(table)
        return latest_revision is not None and (latest_revision / _KEPT).exists()

    def already_has(self, table: Table) -> bool:
        """Return whether the delivery set by ``once`` was committed to ``table``, even if it has since expired."""
        if self.delivery is None:
            return False
        expired_marker = self.folder(table) / _EXPIRED / f"delivery={self.delivery}"
        return self._newest(table, self.delivery) is not None or expired_marker.exists()

    def partitions(self, table: Table) -> set[str]:
        """Return the table's partition values."""
        return set(_get_active_folders(self._parts(table)))

    def partitions_for(self, table: Table, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``: dates, or IDs from a fixed number of buckets."""
        _, partition_expr = self._partitioning(table)
        return {
            partition
            for (partition,) in df.selectExpr(f"string({partition_expr})")
            .distinct()
            .collect()
        }

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        folded: bool = True,
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``. ``folded=False`` leaves appends unmerged.

        A table with no committed revision reads as empty. Data outside the revision folders or missing files raise
        immediately; corrupt files raise when the DataFrame is evaluated.
        """
        folder = self.folder(table)
        entries = folder.names("[^_.]*")
        if unmanaged := [
            name
            for name in entries
            if re.search(r"^part-|\.parquet$|=", name) and not _parse_revision(name)
        ]:
            raise OSError(
                f"{folder.uri} holds data outside its revisions: {unmanaged[0]}"
            )
        active = _get_active_folders(self._parts(table))
        parts = [
            part
            for value, folders in active.items()
            if partitions is None or value in partitions
            for part in folders
        ]
        if not parts:
            return self.empty(table)
        if not table.is_partitioned and (
            empty_parts := [
                part for part in parts if not (folder / part).names("part-*")
            ]
        ):
            raise OSError(
                f"{folder.uri}/{empty_parts[0]} is committed but has no files"
            )
        schema = StructType([*table.struct]).add("revision", "string")
        paths = ((folder / part).uri for part in parts)
        df = read_parquet(
            self.spark, schema, *paths, basePath=folder.uri, **_STRICT_READ_OPTIONS
        )
        if (
            folded
            and table.fold
            and len({_parse_revision(part)[0] for part in parts}) > 1
        ):
            df = table.fold(df)
        return df.selectExpr(*table.columns)

    def read_stored(self, table: Table) -> DataFrame:
        """Read all of the table's data files, whether or not they belong to a current revision."""
        if not self.folder(table).exists():
            return self.empty(table)
        read_options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
        return read_parquet(
            self.spark, table.struct, self.folder(table).uri, **read_options
        )

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_df(self.spark, table.struct)

    def write(
        self,
        table: Table,
        df: DataFrame,
        replacing: Collection[str] = (),
        is_append: bool = False,
    ) -> None:
        """Overwrite the table or, if partitioned, the partitions present in ``df`` or listed in ``replacing``.

        If ``is_append`` is true, append without overwriting anything.
        """
        if self.already_has(table):
            return
        revision_number = (
            max(
                (int(revision["number"]) for revision in self._revisions(table)),
                default=0,
            )
            + 1
        )
        revision_name = (
            f"revision={revision_number:08d}"
            + ".added" * is_append
            + (f"-{self.delivery}" if self.delivery else "")
        )
        target = self.folder(table) / revision_name
        df = df.selectExpr(*table.columns).to(table.struct)
        partition_col = None
        _own_revisions[self.root][table].add(revision_name)
        if table.is_partitioned:
            partition_col, partition_expr = self._partitioning(table)
            df = df.withColumn(partition_col, expr(partition_expr))
            for partition_value in replacing:
                (target / f"{partition_col}={partition_value}").create()
        if self.next_note is not None:
            target.write_text(_NOTE, self.next_note)
        writer = df.write.mode("append").options(
            **_SUCCESS_MARKER_OPTIONS, **get_write_options(table.struct)
        )
        writer.parquet(target.uri, partitionBy=partition_col)

    def publish_guarded(self, table: Table, df: DataFrame, guard: DataFrame) -> bool:
        """Write ``df`` only if ``guard`` is non-empty, so that an empty input never overwrites valid data."""
        if guard.isEmpty():
            if latest_revision := self._newest(table):
                (latest_revision / _KEPT).create()
            return False
        self.write(table, df)
        return True

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, which must already be reduced by the table's ``fold``. Cost scales with the size of ``df``."""
        self.write(
            table, self._packed(table, df) if table.is_partitioned else df, (), True
        )
        self.compact(table, MAX_ADDITIONS)

    def compact(self, table: Table, max_appends: int = 0) -> None:
        """Compact partitions with more than ``max_appends`` appends into one revision. Readers see the same rows."""
        fragmented = {
            value
            for value, folders in _get_active_folders(self._parts(table)).items()
            if len(folders) > 1 + max_appends
        }
        untagged_lake = dataclasses.replace(self, delivery=None)
        if fragmented and table.is_partitioned:
            untagged_lake.rewrite(table, self.read(table, fragmented), fragmented)
        elif fragmented:
            untagged_lake.write(table, self.read(table))

    def rewrite(self, table: Table, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite ``partitions`` with ``df``."""
        self.write(table, self._packed(table, df), partitions)

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions affected by ``changes_df``, applying ``merge_fn`` to their existing rows."""
        if not table.is_partitioned:
            self.write(table, merge_fn(self.read(table)).hint("rebalance"))
        elif affected_partitions := self.partitions_for(table, changes_df):
            self.rewrite(
                table,
                merge_fn(self.read(table, affected_partitions)),
                affected_partitions,
            )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching ``keys``. The keys are evaluated twice and should be cheap.

        If a key may end up with no rows, pass all keys being replaced in ``replacing``.
        """
        keys_df = df if replacing is None else replacing
        updates_df = df.selectExpr(*table.columns)
        self.merge(
            table,
            keys_df,
            lambda existing_df: existing_df.join(
                keys_df, list(keys), "left_anti"
            ).unionByName(updates_df),
        )

    def superseded(self, table: Table, retained_writes: int = 0) -> list[str]:
        """Return the URIs of revisions and partition folders superseded before the last ``retained_writes`` writes."""
        return [
            (self.folder(table) / part).uri
            for part in self._superseded(table, retained_writes)
        ]

    def release(self, table: Table, retained_writes: int = 0) -> list[str]:
        """Return the ``superseded`` URIs, first recording their delivery IDs so they can be deleted safely."""
        return [
            (self.folder(table) / part).uri
            for part in self._released(table, retained_writes)
        ]

    def expire(self, retained_writes: int = 0) -> None:
        """Delete ``superseded`` data written by this process, preserving its delivery IDs for idempotency.

        Data from earlier runs is left to the storage system's retention policy. Folders containing files that the
        lake did not write are also skipped.
        """
        for table, owned_revisions in list(_own_revisions[self.root].items()):
            folder = self.folder(table)
            for part in (
                self._released(table, retained_writes)
                if len(owned_revisions) > 1 + retained_writes
                else ()
            ):
                if _parse_revision(part)[
                    0
                ] in owned_revisions and _contains_only_lake_files(folder / part):
                    folder.file_system.delete((folder / part).path, True)
                    owned_revisions.discard(part)

    def _released(self, table: Table, retained_writes: int) -> list[str]:
        superseded = self._superseded(table, retained_writes)
        markers = {
            f"delivery={delivery}"
            for part in superseded
            if (delivery := _parse_revision(part)["delivery"])
        }
        marker_folder = self.folder(table) / _EXPIRED
        for marker in markers and markers - set(marker_folder.names()):
            (marker_folder / marker).create()
        return superseded

    def _packed(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Large partitions are split across tasks."""
        partition_col, partition_expr = self._partitioning(table)
        return df.withColumn(partition_col, expr(partition_expr)).hint(
            "rebalance", partition_col
        )

    def _partitioning(self, table: Table) -> tuple[str, str]:
        """Return the partition column name and its SQL expression. A bucket column's name encodes the bucket count."""
        if table.partition_by:
            return table.partition_by, table.partition_by
        if table.daily_by:
            return "utc_date", f"to_date({table.daily_by})"
        existing_bucket_counts = (
            int(re.search(r"/bucket_of_(\d+)=", part)[1]) for part in self._parts(table)
        )
        num_buckets = next(
            existing_bucket_counts,
            self.buckets or self.spark.sparkContext.defaultParallelism,
        )
        return (
            f"bucket_of_{num_buckets}",
            f"pmod(xxhash64({table.bucket_by}), {num_buckets})",
        )

    def _revisions(self, table: Table) -> list[re.Match]:
        """List all revisions, newest first, including uncommitted ones."""
        return list(
            filter(None, map(_parse_revision, reversed(self.folder(table).names())))
        )

    def _newest(self, table: Table, delivery: str | None = None) -> Folder | None:
        revision_names = (
            revision[0]
            for revision in self._revisions(table)
            if delivery in (None, revision["delivery"])
        )
        folders = (self.folder(table) / name for name in revision_names)
        return next(
            (folder for folder in folders if (folder / "_SUCCESS").exists()), None
        )

    def _listing(self, table: Table) -> dict[str, list[str]]:
        """Map each committed revision, newest first, to the relative paths of its data folders."""
        entries = self.folder(table).names(
            "revision=*/*" if table.is_partitioned else "revision=*/_SUCCESS"
        )
        committed = (
            _parse_revision(entry)
            for entry in reversed(entries)
            if entry.endswith("/_SUCCESS")
        )
        listing = {
            revision[0]: [] if table.is_partitioned else [revision[0]]
            for revision in committed
            if revision
        }
        for entry in entries:
            revision_name, _, subpath = entry.partition("/")
            if revision_name in listing and "=" in subpath:
                listing[revision_name].append(entry)
        return listing

    def _parts(self, table: Table) -> list[str]:
        return [part for parts in self._listing(table).values() for part in parts]

    def _superseded(self, table: Table, retained_writes: int) -> list[str]:
        older_revisions = list(self._listing(table).items())[retained_writes:]
        in_use = {
            part
            for folders in _get_active_folders(
                [part for _, parts in older_revisions for part in parts]
            ).values()
            for part in folders
        }
        superseded = []
        for revision_name, parts in older_revisions[1:]:
            superseded += (
                [revision_name]
                if in_use.isdisjoint(parts)
                else [part for part in parts if part not in in_use]
            )
        return superseded


def _parse_revision(part: str) -> re.Match | None:
    return _REVISION_PATTERN.fullmatch(part.partition("/")[0])


def _get_active_folders(parts: list[str]) -> dict[str, list[str]]:
    """Map each partition to its folders, from the newest back to and including its latest overwrite."""
    active: dict[str, list[str]] = {}
    for part in parts:
        folders = active.setdefault(part.partition("/")[2].partition("=")[2], [])
        if not folders or _parse_revision(folders[-1])["added"]:
            folders.append(part)
    return active


def _contains_only_lake_files(folder: Folder) -> bool:
    lake_file_pattern = (
        rf"\w+=[^/]+|(\w+=[^/]+/)?part-[^/]+\.parquet|_SUCCESS|{_NOTE}|{_KEPT}"
    )
    return all(
        re.fullmatch(lake_file_pattern, name)
        for name in [*folder.names(), *folder.names("*/*")]
    )
