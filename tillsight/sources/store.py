"""Versioned storage for the tables and models shared between pipeline stages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillsight.errors import MissingInputError
from tillsight.session import run_concurrently
from tillsight.sources import filesystem, scratch
from tillsight.sources.folders import unsorted_writes
from tillsight.sources.schemas import to_ddl

COMPLETE_MARKER = "_COMPLETE"
COMMITS_DIR = "_commits"
NOTE_FILE = "_NOTE"
VERSION_PATTERN = "v[0-9][0-9][0-9][0-9][0-9][0-9]"


class Store:
    """Named outputs under one root directory, each replaced atomically.

    Each write creates a new version directory (``name/v000001``, ``name/v000002``, ...) and adds a
    completion marker last. Readers use the latest committed version, so a failed job leaves the
    previous version current and its partial output is never read. Old versions are not deleted;
    cleanup is left to the owner's retention policy. Assumes a single writer per name.

    Outputs of a multi-output transaction are marked ``_COMPLETE.<id>`` instead, and become visible
    together when the commit marker ``_commits/<id>`` is created.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else scratch.new_temp_path(spark, "run")
        )

    def path(self, name: str) -> str:
        """Return the directory that contains all versions of ``name``."""
        return f"{self.root}/{name}"

    def versions(self, pattern: str) -> dict[str, str]:
        """Return the latest committed version of each output whose name matches a glob pattern."""
        markers = filesystem.find(
            self.spark, self.root, f"{pattern}/{VERSION_PATTERN}/{COMPLETE_MARKER}*"
        )
        current_versions: dict[str, str] = {}
        for name, version, marker in (
            path.rsplit("/", 2) for path in reversed(markers)
        ):
            if name not in current_versions and self._is_committed(marker):
                current_versions[name] = version
        return dict(reversed(current_versions.items()))

    def is_empty(self) -> bool:
        """Return whether the store has no output, committed or partial."""
        return not filesystem.find(self.spark, self.root, "*")

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return bool(self.versions(name))

    def location(self, name: str) -> str:
        """Return the directory of the current version of ``name``."""
        version = self.versions(name).get(name)
        if version is None:
            raise MissingInputError(f"'{name}' has not been written to {self.root}.")
        return f"{self.path(name)}/{version}"

    def require(self, *names: str, stage: str) -> None:
        """Raise if any of ``names`` are missing, listing them and the stage to run."""
        missing = ", ".join(f"'{name}'" for name in names if not self.has(name))
        if missing:
            raise MissingInputError(
                f"{self.root} lacks {missing}; run the {stage} stage first."
            )

    def next_folder(self, name: str) -> str:
        """Return an unused path for the next version of ``name``."""
        existing_versions = filesystem.find(
            self.spark, self.path(name), VERSION_PATTERN
        )
        next_version = int(existing_versions[-1][1:]) + 1 if existing_versions else 1
        return f"{self.path(name)}/v{next_version:06d}"

    @contextmanager
    def replacing(self, name: str, note: str | None = None) -> Iterator[str]:
        """Yield the path for a new version of ``name`` and commit it on success."""
        folder = self.next_folder(name)
        yield folder
        if note is not None:
            filesystem.write_text(self.spark, f"{folder}/{NOTE_FILE}", note)
        self._complete({name: folder})

    @contextmanager
    def replacing_together(self) -> Iterator[Store]:
        """Yield a transactional store whose writes are committed atomically on success.

        The transaction can read its own uncommitted writes.
        """
        transaction = _StoreTransaction(self)
        yield transaction
        self._complete(transaction.pending)

    def write(self, name: str, df: DataFrame, note: str | None = None) -> DataFrame:
        """Write a new version of table ``name`` and read it back."""
        with self.replacing(name, note) as folder:
            df.write.parquet(folder)
        return self._as_stored(df, folder)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently in a single transaction and read them back."""
        with self.replacing_together() as transaction:
            writes = (
                partial(transaction.write, name, df) for name, df in tables.items()
            )
            return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def write_split(
        self, df: DataFrame, target_table: Column, *names: str
    ) -> list[DataFrame]:
        """Write the tables in ``names`` in a single pass, routing rows by ``target_table``."""
        with filesystem.temporary_folder(self.spark, self.root) as staging:
            with unsorted_writes(df.sparkSession):
                df.withColumn("table", target_table).write.partitionBy("table").parquet(
                    f"{staging}/rows"
                )
            for name in names:
                with self.replacing(name) as folder:
                    if filesystem.exists(
                        self.spark, partition_dir := f"{staging}/rows/table={name}"
                    ):
                        filesystem.make_folder(self.spark, self.path(name))
                        filesystem.move(self.spark, partition_dir, folder)
                    else:
                        df.limit(0).write.parquet(folder)
        return [self._as_stored(df, self.location(name)) for name in names]

    def note(self, name: str) -> str | None:
        """Return the current version's note, if any, such as the input it was built from."""
        version = self.versions(name).get(name)
        if version and filesystem.exists(
            self.spark, path := self.path(f"{name}/{version}/{NOTE_FILE}")
        ):
            return filesystem.read_text(self.spark, path)
        return None

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of table ``name``."""
        return self.spark.read.parquet(self.location(name))

    def read_as(self, name: str, schema: Mapping[str, str]) -> DataFrame:
        """Read a table with an explicit schema to avoid a schema inference job."""
        return self.spark.read.schema(to_ddl(schema)).parquet(self.location(name))

    def _as_stored(self, df: DataFrame, folder: str) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(folder)

    def _complete(self, folders: dict[str, str]) -> None:
        commit_id = uuid4().hex
        marker = (
            f"{COMPLETE_MARKER}.{commit_id}" if len(folders) > 1 else COMPLETE_MARKER
        )
        for folder in folders.values():
            filesystem.touch(self.spark, f"{folder}/{marker}")
        if len(folders) > 1:
            filesystem.touch(self.spark, self.path(f"{COMMITS_DIR}/{commit_id}"))

    def _is_committed(self, marker: str) -> bool:
        commit_id = marker.partition(".")[2]
        return not commit_id or filesystem.exists(
            self.spark, self.path(f"{COMMITS_DIR}/{commit_id}")
        )


class _StoreTransaction(Store):
    """A view of a store that defers completion markers until the transaction commits."""

    def __init__(self, outer: Store) -> None:
        super().__init__(outer.spark, outer.root)
        self.outer = outer
        self.pending: dict[str, str] = {}

    def versions(self, pattern: str) -> dict[str, str]:
        if pattern in self.pending:
            return {pattern: self.pending[pattern].rsplit("/", 1)[1]}
        return self.outer.versions(pattern)

    def _complete(self, folders: dict[str, str]) -> None:
        self.pending.update(folders)
