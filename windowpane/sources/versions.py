"""Output tables whose rows can be corrected: every change is one new version.

The rows lie in Parquet folders that are never changed once written.  A small file,
the manifest, lists the folders that make up the table and, for each, the rows of it
that no longer count.  A change writes its new folders first and then the next
manifest, which appears under its name in one step.  Readers follow the latest
manifest, so they see a change whole or not at all, and a change that fails leaves
the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from windowpane.sources import storage
from windowpane.sources import tables as T

FILE_BYTES = 128 << 20   # compacted files have about this size
_ATTEMPTS = 20           # to commit beside other writers


class TableChangedError(RuntimeError):
    """Another writer changed rows that this change had already read."""


@dataclass(frozen=True)
class Part:
    """A folder of rows.  ``load`` names its only load, or is None if it holds several."""

    folder: str
    load: str | None
    without: tuple[str, ...] = ()  # SQL conditions of the rows that no longer count


class VersionedTable:
    """A table of declared ``fields`` at ``location``, made of named loads.

    Writing a load again replaces its rows and no others, also after a compaction.
    Rows are never deduplicated.
    """

    def __init__(self, spark: SparkSession, location: str, fields: list[T.Field]):
        """Open the table, created if absent; one with other columns raises ``SchemaMismatchError``."""
        self._spark, self._location, self._fields = spark, location.rstrip("/"), fields
        self._written: set[str] = set()
        declared = T.struct_type(fields)
        if self._version() < 0:
            storage.write_new_text(spark, self._manifest(0), json.dumps({"schema": declared.jsonValue(), "parts": []}))
        found = StructType.fromJson(self._read_manifest(self._version())["schema"])
        if [(f.name, f.dataType) for f in found] != [(f.name, f.dataType) for f in declared]:
            raise T.SchemaMismatchError(f"table at {location} has columns {found.simpleString()}, declared {declared.simpleString()}")

    # -- reading ---------------------------------------------------------------

    def read(self, with_load: bool = False) -> DataFrame:
        """The rows of the latest version."""
        rows = self._rows(self.parts())
        return rows if with_load else rows.drop(T.LOAD_COLUMN)

    def parts(self) -> list[Part]:
        """The folders that make up the latest version."""
        return self._parts(self._version())

    def _rows(self, parts: list[Part]) -> DataFrame:
        schema = T.struct_type(self._fields).add(T.LOAD_COLUMN, StringType())
        folders: dict[tuple[str, ...], list[str]] = {}
        for part in parts:
            folders.setdefault(part.without, []).append(f"{self._location}/{part.folder}")
        scans = [self._spark.read.schema(schema).parquet(*paths).where(
                     reduce(lambda kept, gone: kept & ~F.coalesce(F.expr(gone), F.lit(False)), without, F.lit(True)))
                 for without, paths in folders.items()]
        return reduce(DataFrame.unionAll, scans) if scans else self._spark.createDataFrame([], schema)

    # -- changes ---------------------------------------------------------------

    def write_load(self, rows: DataFrame, load: str) -> None:
        """Append ``rows`` as a load, or put them in the place of the load of that name."""
        T.check_load_id(load)
        folder = self._write(rows.withColumn(T.LOAD_COLUMN, F.lit(load)))
        gone = f"{T.LOAD_COLUMN} = '{load}'"
        self._commit(lambda parts: [
            *[part if part.load or not self._holds(part, gone) else _less(part, gone) for part in parts if part.load != load],
            Part(folder, load)])

    def write_loads(self, rows: DataFrame) -> None:
        """Append new loads, named by the column ``load_id`` of ``rows``, in one change."""
        added = self._write_by_load(rows)
        self._commit(lambda parts: [*parts, *added])

    def update_loads(self, loads: Collection[str], change: Callable[[DataFrame], DataFrame], step: tuple[str, int] | None = None) -> None:
        """Put ``change(rows)`` in the place of the ``rows`` of some loads, in one change.

        Both have the column ``load_id``; loads without new rows go.  ``step`` names a
        writer and the number of its step, which count only once: the table remembers
        each writer's last step, and a repeated one changes nothing.  If another writer
        changes one of the loads meanwhile, ``TableChangedError`` is raised.
        """
        for load in loads:
            T.check_load_id(load)
        if not loads or step and self._last_step(step[0]) >= step[1]:
            return
        gone = f"{T.LOAD_COLUMN} in ({', '.join(repr(load) for load in sorted(loads))})"
        read = [part for part in self.parts() if part.load in loads or part.load is None and self._holds(part, gone)]
        added = self._write_by_load(change(self._rows(read).where(gone)).hint("rebalance", T.LOAD_COLUMN))

        def updated(parts: list[Part]) -> list[Part]:
            if not set(read) <= set(parts) or any(part.load in loads and part not in read for part in parts):
                raise TableChangedError(f"{self._location}: another writer changed the same loads")
            return [*[_less(part, gone) if part in read else part for part in parts if part.load not in loads], *added]

        self._commit(updated, step)

    def replace_range(self, rows: DataFrame, column: str, start, end, load: str) -> None:
        """Put ``rows`` in the place of all rows whose time ``column`` lies in [``start``, ``end``).

        The files of other rows aren't rewritten.  A new row outside the range fails the job.
        """
        inside = f"{column} >= timestamp '{start.isoformat()}' and {column} < timestamp '{end.isoformat()}'"
        outside = F.raise_error(F.lit(f"row outside the range: {inside}")).cast("boolean")
        folder = self._write(rows.where(F.when(F.expr(inside), True).otherwise(outside)).withColumn(T.LOAD_COLUMN, F.lit(load)))
        self._commit(lambda parts: [*[_less(part, inside) for part in parts], Part(folder, load)])

    def compact(self, file_bytes: int = FILE_BYTES) -> list[Part]:
        """Gather the rows of all loads in few files; returns the parts that these replace.

        Rows are ordered by load, so that replacing one later reads few of them.  If
        another writer changes one of the parts meanwhile, ``TableChangedError`` is
        raised and the table stays as that writer left it.
        """
        before = self.parts()
        size = sum(storage.total_bytes(self._spark, f"{self._location}/{part.folder}") for part in before)
        # A large load spreads over several files by its rows' hashes.
        spread = F.xxhash64(*[field.name for field in self._fields])
        rows = self._rows(before).repartitionByRange(max(1, size // file_bytes), T.LOAD_COLUMN, spread)
        folder = self._write(rows.sortWithinPartitions(T.LOAD_COLUMN))

        def swapped(parts: list[Part]) -> list[Part]:
            if not set(before) <= set(parts):
                raise TableChangedError(f"{self._location} was changed while it was compacted")
            return [Part(folder, None), *[part for part in parts if part not in before]]

        self._commit(swapped)
        return before

    def remove_replaced(self) -> int:
        """Delete the folders that this object wrote and that the table no longer needs.

        Call it when no reader of an earlier version is left.  Folders of other runs stay.
        """
        needed = {part.folder for part in self.parts()}
        unused = {folder for folder in self._written if not any(name == folder or name.startswith(f"{folder}/") for name in needed)}
        for folder in unused:
            storage.remove_folder(self._spark, f"{self._location}/{folder}")
        self._written -= unused
        return len(unused)

    # -- the manifest ----------------------------------------------------------

    def _write(self, rows: DataFrame, by_load: bool = False) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        conformed = T.conform(rows, [*self._fields, T.Field(T.LOAD_COLUMN, "string", False)])
        writer = conformed.withColumn("load", F.col(T.LOAD_COLUMN)).write.partitionBy("load") if by_load else conformed.write
        self._written.add(folder)
        writer.parquet(f"{self._location}/{folder}")
        return folder

    def _write_by_load(self, rows: DataFrame) -> list[Part]:
        folder = self._write(rows, by_load=True)
        found = sorted(storage.data_files(self._spark, f"{self._location}/{folder}"))
        return [Part(f"{folder}/{name}", name.split("=", 1)[1]) for name in found]

    def _last_step(self, writer: str) -> int:
        return self._read_manifest(self._version()).get("steps", {}).get(writer, -1)

    def _holds(self, part: Part, condition: str) -> bool:
        return not self._rows([part]).where(condition).isEmpty()

    def _commit(self, change: Callable[[list[Part]], list[Part]], step: tuple[str, int] | None = None) -> None:
        """Make the changed parts the next version; if another writer took its number, change theirs."""
        for _ in range(_ATTEMPTS):
            version = self._version()
            manifest = self._read_manifest(version) | {"parts": [asdict(part) for part in change(self._parts(version))]}
            if step:
                manifest["steps"] = manifest.get("steps", {}) | dict([step])
            if storage.write_new_text(self._spark, self._manifest(version + 1), json.dumps(manifest)):
                return
        raise TableChangedError(f"{self._location}: other writers were faster {_ATTEMPTS} times")

    def _manifest(self, version: int) -> str:
        return f"{self._location}/_versions/{version:012d}.json"

    def _version(self) -> int:
        return max((int(name.split(".")[0]) for name in storage.data_files(self._spark, f"{self._location}/_versions")
                    if name.endswith(".json")), default=-1)

    def _read_manifest(self, version: int) -> dict:
        return json.loads(storage.read_text(self._spark, self._manifest(version)))

    def _parts(self, version: int) -> list[Part]:
        return [Part(part["folder"], part["load"], tuple(part["without"])) for part in self._read_manifest(version)["parts"]]


def _less(part: Part, gone: str) -> Part:
    return part if gone in part.without else Part(part.folder, part.load, (*part.without, gone))
