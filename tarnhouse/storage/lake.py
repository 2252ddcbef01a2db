"""Data lake layers that store each table as both a path-based table and a catalog table.

Both copies use blue-green publishing. A job writes to the inactive slots, repoints the catalog tables, and then commits
the release by saving a small state file. A job that fails before the commit rolls back the catalog and leaves the layer
unchanged. A table can be rebuilt from its own data, and storage doesn't grow from run to run.

A table can also be maintained by a stream, which stores its rows in buckets until the next full publish.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.functions.names import quoted
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.storage import files
from tarnhouse.storage.catalog import CatalogTable
from tarnhouse.storage.formats import ICEBERG_CATALOG, TRANSACTIONAL_FORMATS, Formats
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.state import StateFile
from tarnhouse.storage.table import PartitionedTable

OTHER_SLOT = {"blue": "green", "green": "blue", None: "blue"}

# Table metadata stored in a layer's state file: slot, formats, schema and sources.
Entry = dict[str, Any]


class TableReader(Protocol):
    """Interface for listing tables and reading them by name."""

    def names(self) -> list[str]: ...

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableBuild:
    """The data to publish for a table, with its lineage as upstream (layer, table) pairs."""

    rows: DataFrame
    sources: tuple[tuple[str, str], ...] = ()


class Release:
    """A snapshot of a layer's published tables, readable until they are republished twice or truncated."""

    def __init__(
        self,
        layer: "Layer",
        entries: Mapping[str, Entry],
        **transforms: Callable[[DataFrame], DataFrame],
    ):
        self.layer = layer
        self._entries = entries
        self._changes = transforms

    def amended(self, **transforms: Callable[[DataFrame], DataFrame]) -> "Release":
        """Return a copy of this release whose `read` applies the given transforms, keyed by table name."""
        return Release(self.layer, self._entries, **transforms)

    def names(self) -> list[str]:
        """Return the sorted table names in this release."""
        return sorted(self._entries)

    def read(self, table: str) -> DataFrame:
        """Read the table's path copy."""
        entry = self._entry(table)
        if self.is_streamed(table):
            df = _streamed_copy(self.layer.spark, entry, entry["format"]).read()
        else:
            schema = (
                None if entry["format"] in TRANSACTIONAL_FORMATS else self.schema(table)
            )
            df = self.layer.spark.read.load(
                self._location(table), entry["format"], schema
            )
        return self._changes[table](df) if table in self._changes else df

    def read_catalog(self, table: str) -> DataFrame:
        """Read the table's catalog copy."""
        if not self.has_catalog_copy(table):
            raise LookupError(f"{self.layer.name} table {table} has no catalog copy")
        return self.layer.read_catalog_copy(table, self._entry(table))

    def read_as_stored(self, table: str) -> DataFrame:
        """Read the table's path copy, inferring the schema from its files instead of using the recorded one."""
        spark = self.layer.spark
        entry = self._entry(table)
        if not self.is_streamed(table):
            return spark.read.load(self._location(table), entry["format"])
        folders = _streamed_copy(spark, entry, entry["format"]).folders()
        return (
            spark.read.load(folders, entry["format"]) if folders else self.read(table)
        )

    def has_catalog_copy(self, table: str) -> bool:
        """Return whether the table was published with a catalog copy."""
        return bool(self._entry(table).get("catalog_format"))

    def is_attached(self, table: str) -> bool:
        """Whether the table's files lie outside the lake."""
        return "attached" in self._entry(table)

    def is_streamed(self, table: str) -> bool:
        """Return whether the table is maintained by a stream and can therefore change without a new release."""
        return "streamed" in self._entries.get(table, {})

    def copies(self) -> list[tuple[str, str, DataFrame]]:
        """Return every stored copy as (table, 'path' or 'catalog', DataFrame)."""
        path_copies = [(table, "path", self.read(table)) for table in self.names()]
        catalog_tables = filter(self.has_catalog_copy, self.names())
        return path_copies + [
            (table, "catalog", self.read_catalog(table)) for table in catalog_tables
        ]

    def schema(self, table: str) -> StructType:
        """Return the schema the table was written with."""
        return StructType.fromJson(self._entry(table)["schema"])

    def sources(self, table: str) -> tuple[tuple[str, str], ...]:
        """Return the upstream (layer, table) pairs that were read to build the table."""
        return tuple(map(tuple, self._entry(table)["sources"]))

    def _location(self, table: str) -> str:
        entry = self._entry(table)
        return entry.get("attached") or self.layer.path_of(table, entry["slot"])

    def _entry(self, table: str) -> Entry:
        if table not in self._entries:
            raise LookupError(
                f"{self.layer.name} has no table {table}; it has {self.names()}"
            )
        return self._entries[table]


def derive(build_fn: Callable[..., DataFrame], *releases: Release) -> TableBuild:
    """Call `build_fn` with a reader for each release, recording the tables it reads as lineage."""
    sources: set[tuple[str, str]] = set()
    df = build_fn(*(_LineageTrackingReader(release, sources) for release in releases))
    return TableBuild(df, tuple(sorted(sources)))


@dataclass(frozen=True)
class _LineageTrackingReader:
    release: Release
    sources: set[tuple[str, str]]

    def names(self) -> list[str]:
        return self.release.names()

    def read(self, table: str) -> DataFrame:
        self.sources.add((self.release.layer.name, table))
        return self.release.read(table)


class Layer:
    """A set of tables published together. Catalog tables are replaced by repointing them to their new files."""

    def __init__(self, lake: "Lake", name: str):
        self.spark = lake.spark
        self.name = name
        self.formats = lake.formats
        self.folder = f"{lake.root}/{name.lower()}"
        self._lake = lake
        self._state = StateFile(lake.spark, self.folder)

    @cached_property
    def database(self) -> str:
        """The layer's catalog database. An explicit lake namespace takes precedence over the last used database."""
        saved_database = (
            None
            if self._lake.has_given_namespace
            else self._state.load().get("database")
        )
        return saved_database or f"{self._lake.namespace}_{self.name.lower()}"

    def current(self) -> Release:
        """Return the currently published release."""
        return Release(self, self._state.load().get("tables", {}))

    def revision(self) -> int:
        """Return the state revision, which increases with every publish."""
        return self._state.load()["revision"]

    def names(self) -> list[str]:
        """Return the names of the currently published tables."""
        return self.current().names()

    def read(self, table: str) -> DataFrame:
        """Read a table's current path copy. Use `current` to read several tables from the same release."""
        return self.current().read(table)

    def publish(
        self,
        builds: Mapping[str, TableBuild],
        exclusive: bool = False,
        approve: Callable[[Release], None] | None = None,
    ) -> Release:
        """Stage the tables and commit them as a single release.

        Each table is computed once; its catalog copy is written from its path copy. `exclusive` drops
        and truncates the layer's other tables. `approve` receives the staged tables before they are
        visible to readers and can abort the publish by raising an exception.
        """
        state = self._state.load()
        previous = state.get("tables", {})
        to_drop = previous.keys() - builds.keys() if exclusive else set()
        self._settle(builds, previous)
        staged = self._stage(builds, previous)
        if approve:
            approve(Release(self, staged))
        entries = {
            table: entry
            for table, entry in (previous | staged).items()
            if table not in to_drop
        }
        try:
            self._expose(staged, staged)
            self._state.save(state, tables=entries, database=self.database)
        except BaseException:
            # Best-effort rollback. If the catalog is unreachable, the next job rolls it back before writing anything.
            with suppress(Exception):
                self._expose(staged, self._state.load().get("tables", {}))
            raise
        for table in to_drop:
            self._withdraw(table, previous[table])
        return Release(self, entries)

    def clear_standby(self, tables: Iterable[str]) -> None:
        """Truncate the tables' inactive slots so that no rows or tables from the previous release are retained."""
        entries, tables = self._state.load().get("tables", {}), list(tables)
        self._settle(tables, entries)
        stale = [
            (name, entries[name] | {"slot": slot})
            for name in tables
            for slot in _inactive_slots(entries[name])
        ]
        run_in_parallel(self.spark, lambda args: self._empty(*args), stale)

    def hand_over(self, folders: Mapping[str, str], source: tuple[str, str]) -> None:
        """Point tables to the data that a stream from `source` maintains at `<folder>/<format>`.

        Path readers see each change as the stream commits it. The catalog is refreshed on each call to this method.
        """
        state = self._state.load()
        entries = dict(state["tables"])
        for table, folder in folders.items():
            entry = {
                "streamed": folder,
                "format": self.formats.path,
                "catalog_format": self.formats.catalog,
            }
            schema = (
                _streamed_copy(self.spark, entry, self.formats.path)
                .read(partitions=())
                .schema
            )
            sources = sorted({*map(tuple, entries[table]["sources"]), source})
            entries[table] = (
                entries[table]
                | entry
                | {"schema": schema.jsonValue(), "sources": sources}
            )
        self._state.save(state, tables=entries)
        self._settle(folders, entries)

    def register(self) -> dict[str, str]:
        """Register the current tables in the session catalog under their previous names, and return those names.

        No data is copied. A table without a catalog copy is registered over the files of its path copy.
        """
        entries = self._state.load().get("tables", {})
        if entries:
            self.create_database()
        unmanaged = [
            table for table, entry in entries.items() if not _is_managed(entry)
        ]
        run_in_parallel(
            self.spark,
            lambda table: self._point_name_to(table, entries[table]),
            unmanaged,
        )
        return {table: self.catalog_name(table) for table in entries}

    def attach(
        self, locations: Mapping[str, str], file_format: str = "parquet"
    ) -> Release:
        """Attach externally stored tables as read-only, without copying their data."""

        def build_entry(location: str) -> Entry:
            schema = self.spark.read.load(location, file_format).schema
            return {
                "attached": location,
                "format": file_format,
                "schema": schema.jsonValue(),
                "sources": [],
            }

        state = self._state.load()
        attached = dict(
            zip(
                locations,
                run_in_parallel(self.spark, build_entry, locations.values()),
                strict=True,
            )
        )
        self._state.save(state, tables=state.get("tables", {}) | attached)
        return self.current()

    def path_of(self, table: str, slot: str) -> str:
        """Return the directory of a table's path copy in the given blue or green slot."""
        return f"{self.folder}/path/{table}/{slot}"

    def catalog_name(self, table: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.database}.{quoted(table)}"

    def catalog_table(self, table: str) -> CatalogTable:
        """Return a handle to a table in this layer's database."""
        is_managed = self.formats.catalog in TRANSACTIONAL_FORMATS
        location = None if is_managed else f"{self.folder}/catalog/{table}"
        return CatalogTable(
            self.spark, self.catalog_name(table), self.formats.catalog, location
        )

    def read_catalog_copy(self, table: str, entry: Entry) -> DataFrame:
        """Read the catalog copy described by `entry`. An unmanaged copy does not need to be registered yet."""
        if _is_managed(entry):
            return self.spark.table(self.catalog_name(table))
        if "streamed" in entry:
            return _streamed_copy(self.spark, entry, entry["catalog_format"]).read()
        return self.spark.read.load(
            *self._catalog_files(table, entry), StructType.fromJson(entry["schema"])
        )

    def create_database(self) -> None:
        """Create this layer's catalog database if it does not exist."""
        # Iceberg catalogs manage their own database locations.
        location_clause = (
            "" if self.formats.catalog == "iceberg" else "LOCATION :folder"
        )
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} {location_clause}"
        self.spark.sql(statement, {"folder": f"{self.folder}/catalog"})

    def _stage(
        self, builds: Mapping[str, TableBuild], current: Mapping[str, Entry]
    ) -> dict[str, Entry]:
        """Write the tables to the slots that are inactive in `current`, and return their new metadata entries."""
        staged = {
            table: self._next_entry(build, current.get(table, {}))
            for table, build in builds.items()
        }
        run_in_parallel(
            self.spark,
            lambda table: self._write(table, staged[table], builds[table].rows),
            builds,
        )
        return staged

    def _write(self, table: str, entry: Entry, df: DataFrame) -> None:
        writer = df.write.option("overwriteSchema", True)
        writer.save(self.path_of(table, entry["slot"]), entry["format"], "overwrite")
        if entry["catalog_format"] and not _is_managed(entry):
            Release(self, {table: entry}).read(table).write.save(
                *self._catalog_files(table, entry), "overwrite"
            )

    def _empty(self, table: str, entry: Entry) -> None:
        slot_entry = {key: value for key, value in entry.items() if key != "streamed"}
        self._write(
            table,
            slot_entry,
            create_local_dataframe(
                self.spark, [], StructType.fromJson(entry["schema"])
            ),
        )

    def _withdraw(self, table: str, entry: Entry) -> None:
        self._drop_name(table)
        if "slot" in entry:
            for slot in (entry["slot"], OTHER_SLOT[entry["slot"]]):
                self._empty(table, entry | {"slot": slot})

    def _next_entry(self, build: TableBuild, previous_entry: Entry) -> Entry:
        return {
            "slot": OTHER_SLOT[previous_entry.get("slot")],
            "format": self.formats.path,
            "catalog_format": self.formats.catalog,
            "schema": build.rows.schema.jsonValue(),
            "sources": build.sources,
        }

    def _settle(self, tables: Iterable[str], entries: Mapping[str, Entry]) -> None:
        """Reconcile the catalog with `entries`, in case an interrupted job left tables pointing to inactive slots."""
        if self.formats.catalog or any(
            entry.get("catalog_format") for entry in entries.values()
        ):
            self.create_database()
        self._expose(
            [table for table in tables if not _is_managed(entries.get(table, {}))],
            entries,
        )

    def _expose(self, tables: Iterable[str], entries: Mapping[str, Entry]) -> None:
        """Sync the given catalog tables with `entries`, dropping those that have no entry."""

        def sync_table(table: str) -> None:
            entry = entries.get(table, {})
            if _is_managed(entry):
                self.catalog_table(table).load(Release(self, entries).read(table))
            elif entry.get("catalog_format") or self.spark.catalog.tableExists(
                self.catalog_name(table)
            ):
                if entry:
                    self._point_name_to(table, entry)
                else:
                    self._drop_name(table)

        run_in_parallel(self.spark, sync_table, tables)

    def _catalog_files(self, table: str, entry: Entry) -> tuple[str, str]:
        """Return the location and format of the files that should back the catalog table."""
        if entry.get("catalog_format"):
            return (
                f"{self.folder}/catalog/{table}/{entry['slot']}",
                entry["catalog_format"],
            )
        return (
            entry.get("attached") or self.path_of(table, entry["slot"]),
            entry["format"],
        )

    def _register_as(self, name: str, table: str, entry: Entry) -> None:
        location, table_format = self._catalog_files(table, entry)
        CatalogTable(self.spark, name, table_format, location).register(
            StructType.fromJson(entry["schema"])
        )

    def _point_name_to(self, table: str, entry: Entry) -> None:
        if "streamed" in entry:
            streamed_table = _streamed_copy(
                self.spark, entry, entry["catalog_format"] or entry["format"]
            )
            view = CatalogTable(
                self.spark,
                self.catalog_name(table),
                streamed_table.file_format,
                streamed_table.path,
            )
            view.register_folders(
                StructType.fromJson(entry["schema"]), streamed_table.folders()
            )
        else:
            self._register_as(self.catalog_name(table), table, entry)

    def _drop_name(self, table: str) -> None:
        self.catalog_table(table).drop()


class ServingLayer(Layer):
    """A layer that must stay available for queries at all times.

    Each slot has its own catalog table, and users query a view over the active one. Altering the
    view switches them to new data or a new schema with zero downtime.
    """

    def _slot_name(self, table: str, entry: Entry) -> str:
        return self.catalog_name(f"{table}_{entry.get('slot', 'attached')}")

    def _point_name_to(self, table: str, entry: Entry) -> None:
        view = self.catalog_name(table)
        target = self._slot_name(table, entry)
        self._register_as(target, table, entry)
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS SELECT * FROM {target}")

    def _drop_name(self, table: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.catalog_name(table)}")

    def _write(self, table: str, entry: Entry, df: DataFrame) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._slot_name(table, entry)}")
        super()._write(table, entry, df)


def _streamed_copy(
    spark: SparkSession, entry: Entry, file_format: str
) -> PartitionedTable:
    return PartitionedTable.stored_at(spark, f"{entry['streamed']}/{file_format}")


def _inactive_slots(entry: Entry) -> list[str]:
    return ["blue", "green"] if "streamed" in entry else [OTHER_SLOT[entry["slot"]]]


def _is_managed(entry: Entry) -> bool:
    """Return whether the catalog copy's format manages its own location and supports atomic overwrites."""
    return entry.get("catalog_format") in TRANSACTIONAL_FORMATS


class Lake:
    """A lake's root path and storage formats, passed to every layer job.

    The catalog databases are `<namespace>_bronze`, `_silver`, `_gold` and `_reports`. The namespace may be prefixed
    with a catalog name. It defaults to the last used namespace, or else is derived from the root so that table names
    never collide across lakes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Formats = Formats(),
        namespace: str | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.formats = formats
        self.has_given_namespace = bool(namespace)
        self.namespace = (
            namespace or f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if formats.catalog == "iceberg" and "." not in self.namespace:
            self.namespace = f"{ICEBERG_CATALOG}.{self.namespace}"
        serving_layer_cls = (
            Layer if formats.catalog in TRANSACTIONAL_FORMATS else ServingLayer
        )
        self.bronze = Layer(self, "Bronze")
        self.silver = Layer(self, "Silver")
        self.gold = serving_layer_cls(self, "Gold")
        self.reports = serving_layer_cls(self, "Reports")
        self.layers = (self.bronze, self.silver, self.gold, self.reports)

    def register(self) -> dict[tuple[str, str], str]:
        """Register all current tables in the session catalog and return their names, keyed by (layer, table).

        Tables, formats and names come from the lake's stored metadata, so a new process needs only the root path.
        """
        return {
            (layer.name, table): name
            for layer in self.layers
            for table, name in layer.register().items()
        }

    def tables(self) -> list[tuple[Release, str]]:
        """Return a (release, table name) pair for every table in every layer."""
        releases = [layer.current() for layer in self.layers]
        return [(release, table) for release in releases for table in release.names()]

    def operations(self, table: str) -> Ledger:
        """Return one of the lake's append-only operational metadata tables."""
        return Ledger(self.spark, f"{self.root}/operations/{table}")
