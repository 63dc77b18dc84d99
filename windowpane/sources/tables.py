"""Typed output tables with idempotent appends.

A table is a Parquet folder partitioned by ``load_id``; every write fills
exactly one load.  Writing a load again replaces that load only (dynamic
partition overwrite), so a retried batch or a replayed micro-batch adds its
rows once, while all other loads - earlier runs, other writers - stay.
Rows are never deduplicated: the statistics have no key, and identical rows
are legitimate.

The declared schema comes from a schema sheet: rows of ``(name, type,
mode)`` with a header row.  It is stored beside the data in
``_schema.json`` (hidden from Parquet scans by its leading underscore) and
checked before every write.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

from windowpane.sources import storage

LOAD_COLUMN = "load_id"

# Declared types of a schema sheet and the Spark types that hold them.
# INTEGER is 64-bit and FLOAT is double precision in the declaring system.
DECLARED_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "TIMESTAMP": "timestamp",
}

# Declared modes: blank or NULLABLE allow nulls, REQUIRED refuses them.
DECLARED_MODES = {"": True, "NULLABLE": True, "REQUIRED": False}

_NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*\z"


class SchemaMismatchError(RuntimeError):
    """An existing table's columns differ from the declared ones."""


class DeclaredSchemaError(ValueError):
    """A schema sheet declares a type or mode that cannot be created."""


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str
    nullable: bool


def declared_fields(sheet_rows: DataFrame) -> DataFrame:
    """Read schema-sheet rows into typed field rows.

    Input columns: ``sheet``, ``row_no``, ``name``, ``type``, ``mode``.  The
    header row (row 0) of each sheet and rows whose cells are all blank are
    skipped.  Output: ``sheet``, ``position``, ``name`` as written,
    ``data_type`` (null for an unknown type), ``nullable`` (null for an
    unknown mode) and ``problem``: the first of ``bad_name``,
    ``unknown_type``, ``unknown_mode``, else null.
    """
    type_key = F.upper(F.col("type"))
    mode_key = F.upper(F.col("mode"))
    data_type = F.lit(None).cast("string")
    for declared, spark_type in reversed(DECLARED_TYPES.items()):
        data_type = F.when(type_key == declared, F.lit(spark_type)).otherwise(data_type)
    nullable = F.lit(None).cast("boolean")
    for declared, allows_null in reversed(DECLARED_MODES.items()):
        nullable = F.when(mode_key == declared, F.lit(allows_null)).otherwise(nullable)
    blank = ((F.trim(F.col("name")) == "") & (F.trim(F.col("type")) == "")
             & (F.trim(F.col("mode")) == ""))
    rows = (sheet_rows
            .where((F.col("row_no") != 0) & ~blank)
            .select("sheet", F.col("row_no").cast("int").alias("position"), "name",
                    data_type.alias("data_type"), nullable.alias("nullable")))
    problem = (F.when(~F.col("name").rlike(_NAME_PATTERN), F.lit("bad_name"))
               .when(F.col("data_type").isNull(), F.lit("unknown_type"))
               .when(F.col("nullable").isNull(), F.lit("unknown_mode")))
    return rows.withColumn("problem", problem)


def schema_from_sheet(sheet_rows: DataFrame, sheet: str) -> list[Field]:
    """The fields declared by one sheet, in sheet order.

    Fails on an unknown type or mode, since such a table cannot be created.
    The sheet is configuration, so its rows are brought to the driver.
    """
    rows = (declared_fields(sheet_rows.where(F.col("sheet") == sheet))
            .orderBy("position").collect())
    if not rows:
        raise DeclaredSchemaError(f"schema sheet {sheet!r} declares no fields")
    fields = []
    for r in rows:
        if r.data_type is None:
            raise DeclaredSchemaError(f"sheet {sheet!r} field {r.name!r}: unknown type")
        if r.nullable is None:
            raise DeclaredSchemaError(f"sheet {sheet!r} field {r.name!r}: unknown mode")
        fields.append(Field(r.name, r.data_type, bool(r.nullable)))
    return fields


def struct_type(fields: list[Field]) -> StructType:
    return StructType([StructField(f.name, _parse_datatype_string(f.data_type), f.nullable)
                       for f in fields])


# The statistics table as the pipeline writes it.
STATS_FIELDS = [
    Field("url", "string", True),
    Field("num_reviews", "bigint", True),
    Field("score", "double", True),
    Field("first_date", "timestamp", True),
    Field("last_date", "timestamp", True),
]


def conform(rows: DataFrame, fields: list[Field]) -> DataFrame:
    """Order and cast columns to the declared fields; refuse nulls where REQUIRED.

    A declared column missing from ``rows`` fails at once.  A null in a
    REQUIRED column fails the job when the rows are computed or counted, so a
    write of them commits nothing.  The check is a filter, which stays in the
    plan even where its column is not read.
    """
    missing = [f.name for f in fields if f.name not in rows.columns]
    if missing:
        raise DeclaredSchemaError(f"declared columns missing from the rows: {missing}")
    conformed = rows.select(*[F.col(f.name).cast(f.data_type).alias(f.name) for f in fields])
    for f in fields:
        if not f.nullable:
            fail = F.raise_error(F.lit(f"null in REQUIRED column {f.name}")).cast("boolean")
            conformed = conformed.where(F.when(F.col(f.name).isNull(), fail).otherwise(F.lit(True)))
    return conformed


def _marker(location: str) -> str:
    return f"{location.rstrip('/')}/_schema.json"


def existing_schema(spark: SparkSession, location: str) -> StructType | None:
    """The declared schema stored with a table, or None if there is no table.

    A folder of Parquet data without a stored schema (written by another
    tool) is described by its files' schema.
    """
    text = storage.read_text(spark, _marker(location))
    if text is not None:
        return StructType.fromJson(json.loads(text))
    if not storage.has_data_files(spark, location):
        return None
    found = spark.read.parquet(location).schema
    return StructType([f for f in found.fields if f.name != LOAD_COLUMN])


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def create_table(spark: SparkSession, location: str, fields: list[Field]) -> StructType:
    """Create the table at ``location`` unless it exists; return its schema.

    An existing table with the same columns (names, order and types) is kept
    with its rows; one with other columns raises ``SchemaMismatchError``.
    Running twice changes nothing.
    """
    declared = struct_type(fields)
    found = existing_schema(spark, location)
    if found is not None:
        if not _same_columns(found, declared):
            raise SchemaMismatchError(
                f"table at {location} has columns {found.simpleString()}, "
                f"declared {declared.simpleString()}")
        return found
    storage.write_text(spark, _marker(location), declared.json())
    return declared


def table_columns(schema: StructType) -> list[tuple[int, str, str, bool]]:
    """``(position, name, data_type, nullable)`` of each column, from 1."""
    return [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(schema.fields)]


def check_table(spark: SparkSession, location: str, fields: list[Field]) -> None:
    """Fail unless the table exists with exactly the declared columns."""
    found = existing_schema(spark, location)
    declared = struct_type(fields)
    if found is None:
        raise SchemaMismatchError(f"no table at {location}")
    if not _same_columns(found, declared):
        raise SchemaMismatchError(
            f"table at {location} has columns {found.simpleString()}, "
            f"declared {declared.simpleString()}")


def catalog_name(name: str) -> str:
    """``name`` as the session catalog takes it.

    Other characters than lower-case letters, digits and ``_`` become ``_``, followed by
    a short hash of the name, so that different names stay different.
    """
    if re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        return name
    return f"{re.sub('^(?=[0-9])|[^a-z0-9_]', '_', name.lower())}_{hashlib.sha1(name.encode()).hexdigest()[:8]}"


def _quoted_name(name: str) -> str:
    parts = name.split(".")
    if len(parts) != 2 or not all(re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", p) for p in parts):
        raise ValueError(f"catalog name must be DATABASE.TABLE of plain names: {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def register_table(spark: SparkSession, name: str, location: str, fields: list[Field],
                   database_location: str | None = None) -> None:
    """Make a table queryable by name (``DATABASE.TABLE``) in the session catalog.

    Creates the database (at ``database_location``, or where the session keeps
    its databases) and the table if absent (``IF NOT EXISTS``), as an
    external Parquet table partitioned by ``load_id`` over ``location``, and
    registers the loads already there.  A name already registered with other
    columns or another location raises ``SchemaMismatchError``.
    """
    quoted = _quoted_name(name)
    database = name.split(".")[0]
    create_table(spark, location, fields)
    place = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
    declared = struct_type(fields)
    if spark.catalog.tableExists(name):
        found = spark.table(name).schema
        found = StructType([f for f in found.fields if f.name != LOAD_COLUMN])
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted}").collect()}
        same_place = details.get("Location", "").rstrip("/").endswith(location.rstrip("/").split(":", 1)[-1])
        if not _same_columns(found, declared) or not same_place:
            raise SchemaMismatchError(f"{name} is registered with other columns or another location")
    else:
        columns = ", ".join(f"`{f.name}` {f.data_type.upper()}" for f in fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} ({columns}, `{LOAD_COLUMN}` STRING) "
                  f"USING parquet PARTITIONED BY (`{LOAD_COLUMN}`) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {quoted} RECOVER PARTITIONS")


def check_load_id(load_id: str) -> None:
    """Refuse load names that could mean something in a path or a condition."""
    if not re.fullmatch(r"[A-Za-z0-9_.\-]+", load_id):
        raise ValueError(f"load id must be a plain name: {load_id!r}")


def write_load(rows: DataFrame, location: str, fields: list[Field], load_id: str,
               check: bool = True, catalog_name: str | None = None) -> None:
    """Write ``rows`` as load ``load_id`` of the table, replacing only that load.

    The table's schema is compared with ``fields`` first.  The write commits
    all of its files or none, so a failed write leaves the table unchanged,
    and writing the same load again replaces it instead of adding rows; a
    load written again without rows ends up empty.
    With ``catalog_name`` (see ``register_table``) the load is also added to
    the catalog table, so queries by name see it.
    """
    check_load_id(load_id)
    if check:
        check_table(rows.sparkSession, location, fields)
    folder = f"{location.rstrip('/')}/{LOAD_COLUMN}={load_id}"
    before = storage.data_files(rows.sparkSession, folder)
    (conform(rows, fields)
     .withColumn(LOAD_COLUMN, F.lit(load_id))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_COLUMN)
     .parquet(location))
    if before and before == storage.data_files(rows.sparkSession, folder):
        # Nothing to write replaces nothing: put an empty file in place of the old rows.
        (rows.sparkSession.createDataFrame([], struct_type(fields)).coalesce(1)
         .write.mode("overwrite").parquet(folder))
    if catalog_name:
        quoted = _quoted_name(catalog_name)
        spark = rows.sparkSession
        spark.sql(f"ALTER TABLE {quoted} ADD IF NOT EXISTS PARTITION (`{LOAD_COLUMN}` = '{load_id}')")
        spark.sql(f"REFRESH TABLE {quoted}")


def read_table(spark: SparkSession, location: str, fields: list[Field],
               load_id: str | None = None, with_load: bool = False) -> DataFrame:
    """The rows of a table, or of one load of it, in declared column order."""
    schema = struct_type(fields).add(LOAD_COLUMN, StringType())
    rows = spark.read.schema(schema).parquet(location)
    if load_id is not None:
        rows = rows.where(F.col(LOAD_COLUMN) == load_id)
    names = [f.name for f in fields] + ([LOAD_COLUMN] if with_load else [])
    return rows.select(*names)
