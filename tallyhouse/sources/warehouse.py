"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a small JSON commit file then lists the folders that make
up each table. Readers use the latest commit, so they never see a partial write, and a job that
is interrupted at any point leaves the previous state intact. Nothing is modified in place::

    <warehouse>/commits/0000000007.json
    <warehouse>/<table>/<write id>/[part=<label>/]*.parquet
"""

import json
from collections.abc import Collection, Mapping
from datetime import date
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources import catalog, files
from tallyhouse.sources.tables import Layout, Table, remove_if_owned

_DATABASE_METADATA_KEY = "catalog.database"
_VIEW_NAMES_LOCK = Lock()


class NotBuiltError(LookupError):
    """Raised when a required table, model or previous build is missing from the warehouse."""


class Warehouse:
    """The tables in a folder, as of a given ``version`` or the latest commit by default.

    Supports concurrent readers and a single writing job: a commit fails if another job has
    committed since this one opened or last refreshed the warehouse.
    """

    def __init__(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._lock = Lock()
        self.version = 0
        self._state: dict[str, Any] = {"tables": {}, "notes": {}}
        if version is not None:
            if not files.exists(spark, self._commit_file(version)):
                raise NotBuiltError(f"there is no version {version} in {self.folder}")
            self._load(version)
        elif commits := files.list_names(spark, f"{self.folder}/commits"):
            self._load(int(commits[-1].removesuffix(".json")))

    def refresh(self) -> None:
        """Load newer commits from other jobs without listing the whole commit log."""
        while files.exists(self.spark, self._commit_file(self.version + 1)):
            self._load(self.version + 1)

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def table_names(self) -> list[str]:
        """The names of the committed tables."""
        return sorted(self._state["tables"])

    @property
    def notes(self) -> Mapping[str, Any]:
        """Job metadata committed with the tables, such as as-of times and progress."""
        return self._state["notes"]

    @property
    def database(self) -> str | None:
        """The Spark catalog database set by ``register``, if any."""
        return self.notes.get(_DATABASE_METADATA_KEY)

    def table(self, name: str) -> Table:
        """Return the committed snapshot of a table."""
        if name not in self:
            raise NotBuiltError(f"table {name} has not been built in {self.folder}")
        entry = dict(self._state["tables"][name])
        entry["schema"] = StructType.fromJson(entry["schema"])
        entry["layout"] = entry["layout"] and Layout(*entry["layout"])
        return Table(self.spark, f"{self.folder}/{name}", **entry)

    def read(
        self, name: str, *columns: str, days: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read a committed table, optionally selecting only the given columns.

        Args:
            days: Inclusive start and end dates. Partitions outside the range are pruned.
        """
        df = self.table(name).read_days(*days) if days else self.table(name).read()
        return df.select(*columns) if columns else df

    def stage(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        clustered: bool = False,
    ) -> Table:
        """Write ``df`` as the next snapshot of a table without committing it."""
        empty_table = Table(self.spark, f"{self.folder}/{name}", df.schema, layout)
        return empty_table.append(df, clustered)

    def commit(
        self, tables: Mapping[str, Table], metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit new table snapshots and optional job metadata."""
        entries = {
            name: {
                "schema": table.schema.jsonValue(),
                "layout": table.layout,
                "partitions": table.partitions,
                "patches": table.patches,
                "key": table.key,
            }
            for name, table in tables.items()
        }
        with self._lock:
            state = {
                "tables": {**self._state["tables"], **entries},
                "notes": {**self.notes, **(metadata or {})},
            }
            files.create_text_file(
                self.spark, self._commit_file(self.version + 1), json.dumps(state)
            )
            self._state = state
            self.version += 1
            for name in tables if self.database else ():
                catalog.create_or_replace_view(self.database, name, tables[name])

    def publish(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Create or overwrite a table with ``df`` and read it back."""
        self.commit({name: self.stage(name, df, layout)})
        return self.read(name)

    def publish_all(self, dfs: Mapping[str, DataFrame]) -> None:
        """Stage several tables concurrently, then overwrite them in a single commit."""
        staged = run_concurrently(
            self.spark, lambda name: self.stage(name, dfs[name]), dfs
        )
        self.commit(dict(zip(dfs, staged)))

    def publish_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.table_names:
            publish_view(self.read(name), name)

    def register(self, database: str) -> None:
        """Register every table as a view in a Spark catalog database, updated on each commit."""
        tables = {name: self.table(name) for name in self.table_names}
        self.commit(tables, {_DATABASE_METADATA_KEY: database})

    def unused_folders(self, names: Collection[str] | None = None) -> list[str]:
        """List folders that no committed table references: superseded data and aborted writes.

        They are retained for active readers and can be deleted once no job is using the
        warehouse. If ``names`` is given, only those tables' folders are listed.
        """
        unused = []
        for name in self.table_names if names is None else names:
            referenced = set(self.table(name).folders()) if name in self else set()
            parents = {folder.rpartition("/")[0] for folder in referenced}
            for write_path in files.list_paths(self.spark, f"{self.folder}/{name}"):
                paths = (
                    files.list_paths(self.spark, write_path)
                    if write_path in parents
                    else [write_path]
                )
                unused += [path for path in paths if path not in referenced]
        return unused

    def remove_own_unused_folders(
        self, names: Collection[str] | None = None
    ) -> list[str]:
        """Delete the ``unused_folders`` that this process wrote and return those that remain."""
        self.refresh()
        unused = self.unused_folders(names)
        return [folder for folder in unused if not remove_if_owned(self.spark, folder)]

    def _load(self, version: int) -> None:
        self._state = json.loads(
            files.read_text(self.spark, self._commit_file(version))
        )
        self.version = version

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view without materializing it, and return the view."""
    with _VIEW_NAMES_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
