"""A catalog schema of Parquet tables that are partitioned and overwritten by quarter."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quarterbook.functions.text import literal, quoted
from quarterbook.operators.sizing import (
    folder_writer,
    grouped_for_writing,
    split_into_quarter_batches,
)
from quarterbook.periods import Period, list_quarters
from quarterbook.schemas import QUARTER
from quarterbook.session import scratch_folder
from quarterbook.storage import files

BATCH_ID_COLUMN = "batch_id"

# Table directories are named like partitions of a common parent, so a single pass can write multiple tables.
_TABLES_FOLDER = "tables"
_TABLE_COLUMN = "table"

# Stored in each table's directory so a session with a new catalog can recover the schema, even for an empty table.
_DEFINITION_FILE = "_definition.json"

# The quarters to overwrite: a single period, a list of labels, the quarters in a DataFrame, or None for all.
Scope = Period | Sequence[str] | DataFrame | None


class LoadMismatch(Exception):
    """A table's row count differs from the number of rows loaded into it."""


class NameTaken(Exception):
    """A table with this name already exists with a different location, partitioning or schema."""


@dataclass(frozen=True)
class TableRoutes:
    """Routing for a single-pass, multi-table write: `destination` names each row's table, `tables` lists their columns."""

    destination: Column
    tables: Mapping[str, Sequence[str]]


class Warehouse:
    """A catalog schema and the directory that stores its tables.

    Every write overwrites whole partitions, which Spark stages and then commits. A job can therefore
    be retried after any failure without duplicating rows. The directory outlives the catalog, so a new
    session can recover the tables. Unless a schema name is given, each directory gets a unique one.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.schema = (
            schema
            or f"quarterbook_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self._layouts: dict[str, StructType] = {}
        self._partitioning: dict[str, list[str]] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.schema)} LOCATION {literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty, isolated warehouse in the shared directory."""
        location = scratch_folder(spark, purpose)
        return cls(spark, location, files.base_name(location))

    def folder(self, *parts: str) -> str:
        """Return a warehouse path for non-table artifacts, such as exports and saved models."""
        return "/".join([self.location, *parts])

    def path(self, name: str) -> str:
        """Return a table's directory."""
        return table_folder(self.location, name)

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified SQL name of a table or view."""
        return f"{quoted(self.schema)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table has been created in this warehouse."""
        return files.exists(self.spark, f"{self.path(name)}/{_DEFINITION_FILE}")

    def stored_tables(self) -> list[str]:
        """List the names of all tables created in this warehouse."""
        definition_paths = files.glob_paths(
            self.spark,
            self.folder(_TABLES_FOLDER),
            f"{_TABLE_COLUMN}=*/{_DEFINITION_FILE}",
        )
        return [
            path.split("/")[-2].removeprefix(f"{_TABLE_COLUMN}=")
            for path in definition_paths
        ]

    def table(self, name: str) -> DataFrame:
        """Read a table's current rows directly from its directory, so Spark can estimate its size."""
        if name not in self._layouts:
            self._adopt(name)
        table_schema = self._layouts[name]
        return (
            self.spark.read.schema(table_schema)
            .parquet(self.path(name))
            .select(*map(quoted, table_schema.names))
        )

    def view(self, name: str) -> DataFrame:
        """Read a view or table through the catalog, which prunes partitions before listing files."""
        return self.spark.table(self.qualified(name))

    def quarters(self, name: str) -> list[str]:
        """List the quarters for which a table has partition directories."""
        return [
            _parse_partition_values(folder, [QUARTER])[QUARTER]
            for folder in self._partition_folders(name, [QUARTER])
        ]

    def batches(self, name: str) -> list[int]:
        """List the batch IDs of a table partitioned only by batch ID."""
        return [
            int(_parse_partition_values(folder, [BATCH_ID_COLUMN])[BATCH_ID_COLUMN])
            for folder in self._partition_folders(name, [BATCH_ID_COLUMN])
        ]

    def create(
        self, name: str, layout: StructType, partition_by: Sequence[str] = (QUARTER,)
    ) -> None:
        """Create an empty table if it does not exist. An existing table must have the same columns, in any order."""
        partition_by = list(partition_by)
        if self._partitioning.get(name) == partition_by and _column_signatures(
            self._layouts[name]
        ) == _column_signatures(layout):
            return
        self._check_name(name, self.path(name))
        if self.has(name):
            layout = self._stored_layout(name, layout, partition_by)
        self._store_definition(name, layout, partition_by)
        self._declare(name, layout, self.path(name), partition_by)
        self._layouts[name], self._partitioning[name] = layout, partition_by

    def attach(self, name: str, layout: StructType, path: str) -> None:
        """Register existing Parquet data as an external table in this schema, without copying it."""
        path = files.qualify_path(self.spark, path)
        self._check_name(name, path)
        self._declare(
            name,
            layout,
            path,
            [QUARTER] if files.glob_paths(self.spark, path, f"{QUARTER}=*") else (),
        )

    def adopt_stored_tables(self) -> None:
        """Register tables written by earlier sessions in this session's catalog."""
        for name in self.stored_tables():
            self._adopt(name)

    def define_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view over this schema's tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.view(name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite an unpartitioned table with `df`."""
        self.create(name, df.schema, ())
        df.select(*map(quoted, self._layouts[name].names)).write.insertInto(
            self.qualified(name), overwrite=True
        )
        # The overwrite clears the whole directory, including the definition file.
        self._store_definition(name, df.schema, ())

    def replace_quarters(
        self,
        target: str | TableRoutes,
        df: DataFrame,
        scope: Scope,
        within: Sequence[str] = (),
        clustered: bool = False,
        quarters: Sequence[str] = (),
    ) -> None:
        """Overwrite the quarters in `scope` with `df`, leaving other quarters unchanged.

        A quarter in scope with no new rows is truncated. `within` adds partition columns below the
        quarter. Set `clustered` if each task already holds few quarters, to skip the shuffle that
        balances the output files. A single period never needs that shuffle. For `quarters`, see
        `replace_partitions`.
        """
        partition_by = [QUARTER, *within]
        existing_partitions = [
            (
                name,
                _parse_partition_values(folder, partition_by),
                files.find_any_data_file(self.spark, folder),
            )
            for name in _columns_by_table(target, df)
            for folder in self._partition_folders(name, partition_by)
        ]
        self.replace_partitions(
            target, df, partition_by, clustered or isinstance(scope, Period), quarters
        )

        # A partition that still contains one of its old files received no new rows.
        stale_partitions = [
            (name, spec)
            for name, spec, file in existing_partitions
            if file and files.exists(self.spark, file)
        ]
        if stale_partitions and scope is not None:
            quarters_in_scope = _labels(scope)
            stale_partitions = [
                (name, spec)
                for name, spec in stale_partitions
                if spec[QUARTER] in quarters_in_scope
            ]
        for name, spec in stale_partitions:
            self._empty_partition(name, spec)

    def append_batch(
        self,
        target: str | TableRoutes,
        df: DataFrame,
        batch_id: int,
        by: Sequence[str] = (),
        clustered: bool = False,
    ) -> None:
        """Write a micro-batch to its own partitions, so a replay overwrites the previous attempt."""
        partition_by = [*by, BATCH_ID_COLUMN]
        self._overwrite(
            target,
            df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint")),
            partition_by,
            clustered,
        )
        for name in _columns_by_table(target, df):
            self._register_partitions(name, partition_by, batch_id)

    def discard_batch(
        self, table_names: Iterable[str], batch_id: int, by: Sequence[str] = ()
    ) -> None:
        """Truncate the partitions of an interrupted batch, for loads whose retry may produce different rows."""
        partition_by = [*by, BATCH_ID_COLUMN]
        for name in filter(self.has, table_names):
            self._adopt(name)
            for folder in self._partition_folders(name, partition_by, batch_id):
                self._empty_partition(
                    name, _parse_partition_values(folder, partition_by)
                )

    def move_in(self, name: str, staging_dir: str) -> None:
        """Move quarter-partitioned Parquet files from `staging_dir` into a table.

        Each file is either in staging or in the table, so an interrupted move is safe to retry.
        """
        for file in files.glob_paths(self.spark, staging_dir, f"{QUARTER}=*/part-*"):
            files.publish(
                self.spark, file, "/".join([self.path(name), *file.split("/")[-2:]])
            )
        self._register_partitions(name, [QUARTER])
        self.spark.catalog.refreshTable(self.qualified(name))

    def replace_partitions(
        self,
        target: str | TableRoutes,
        df: DataFrame,
        partition_by: Sequence[str],
        clustered: bool = False,
        quarters: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, creating the target tables if needed.

        Pass `quarters` when `df` is read directly from a table. If there are more quarters than a task
        can keep files open for, they are written in multiple passes to avoid a sort.
        """
        for batch_df in split_into_quarter_batches(df, quarters):
            self._overwrite(target, batch_df, partition_by, clustered)
        for name in _columns_by_table(target, df):
            self._register_partitions(name, partition_by)

    def _overwrite(
        self,
        target: str | TableRoutes,
        df: DataFrame,
        partition_by: Sequence[str],
        clustered: bool,
    ) -> None:
        for name, columns in _columns_by_table(target, df).items():
            table_columns = dict.fromkeys([*columns, *partition_by])
            self.create(
                name,
                StructType([df.schema[column] for column in table_columns]),
                partition_by,
            )

        if isinstance(target, TableRoutes):
            df, path, partition_columns = (
                df.withColumn(_TABLE_COLUMN, target.destination),
                self.folder(_TABLES_FOLDER),
                [_TABLE_COLUMN],
            )
        else:
            path, partition_columns = self.path(target), []
        partition_columns += partition_by
        writer = folder_writer(
            df if clustered else grouped_for_writing(df, *partition_columns),
            *partition_columns,
        ).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, compression="snappy"
        )

    def _empty_partition(self, name: str, spec: Mapping[str, str]) -> None:
        nulls = ", ".join(
            "NULL" for column in self._layouts[name].names if column not in spec
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.qualified(name)} {_partition_sql(spec)} SELECT {nulls} WHERE false"
        )

    def _definition(self, name: str) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.path(name)}/{_DEFINITION_FILE}")
        )

    def _stored_layout(
        self, name: str, expected_schema: StructType, partition_by: list[str]
    ) -> StructType:
        definition = self._definition(name)
        if (stored_partition_by := definition["partition_by"]) != partition_by:
            raise NameTaken(
                f"{name} is stored by {stored_partition_by} and not by {partition_by}; use another warehouse"
            )
        stored_schema = StructType.fromJson(definition["columns"])
        if mismatched_columns := _column_signatures(stored_schema) ^ _column_signatures(
            expected_schema
        ):
            raise NameTaken(
                f"{name} and the rows for it differ in the columns {', '.join(sorted(mismatched_columns))}"
            )
        return stored_schema

    def _store_definition(
        self, name: str, layout: StructType, partition_by: Sequence[str]
    ) -> None:
        if not self.has(name):
            definition = {
                "columns": layout.jsonValue(),
                "partition_by": list(partition_by),
            }
            files.write_text(
                self.spark,
                f"{self.path(name)}/{_DEFINITION_FILE}",
                json.dumps(definition),
            )

    def _check_name(self, name: str, path: str) -> None:
        """Reject a name registered at a different location, since writing to it would overwrite the data there."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON").first()[
                0
            ]
        )
        location = metadata.get("location")
        if location is None or files.qualify_path(self.spark, location) != path:
            raise NameTaken(
                f"{self.schema}.{name} stands for {location or 'a view'}; use another schema for {path}"
            )

    def _declare(
        self, name: str, layout: StructType, path: str, partition_by: Sequence[str]
    ) -> None:
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in layout
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns_ddl}) USING parquet {partition_clause} "
            f"LOCATION {literal(path)}"
        )
        if partition_by and files.glob_paths(self.spark, path, f"{partition_by[0]}=*"):
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def _partition_folders(
        self, name: str, partition_by: Sequence[str], batch_id: int | None = None
    ) -> list[str]:
        partition_filter = {} if batch_id is None else {BATCH_ID_COLUMN: batch_id}
        pattern = "/".join(
            f"{column}={partition_filter.get(column, '*')}" for column in partition_by
        )
        return files.glob_paths(self.spark, self.path(name), pattern)

    def _register_partitions(
        self, name: str, partition_by: Sequence[str], batch_id: int | None = None
    ) -> None:
        # Unlike recoverPartitions, this does not list every file in the table to gather statistics.
        if folders := self._partition_folders(name, partition_by, batch_id):
            partition_clauses = " ".join(
                _partition_sql(_parse_partition_values(folder, partition_by))
                for folder in folders
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {partition_clauses}"
            )

    def _adopt(self, name: str) -> None:
        if not self.has(name):
            raise LookupError(f"The warehouse at {self.location} has no table {name}")
        definition = self._definition(name)
        self.create(
            name, StructType.fromJson(definition["columns"]), definition["partition_by"]
        )


def table_folder(location: str, name: str) -> str:
    """Return a table's directory in the warehouse at `location`."""
    return f"{location.rstrip('/')}/{_TABLES_FOLDER}/{_TABLE_COLUMN}={name}"


def _column_signatures(layout: StructType) -> set[str]:
    return {field.simpleString() for field in layout}


def _labels(scope: Scope) -> Sequence[str]:
    if isinstance(scope, DataFrame):
        return list_quarters(scope)
    return [scope.label] if isinstance(scope, Period) else scope


def _columns_by_table(
    target: str | TableRoutes, df: DataFrame
) -> Mapping[str, Sequence[str]]:
    return target.tables if isinstance(target, TableRoutes) else {target: df.columns}


def _parse_partition_values(folder: str, partition_by: Sequence[str]) -> dict[str, str]:
    segments = folder.split("/")[-len(partition_by) :]
    return {
        column: unquote(segment.split("=", 1)[1])
        for column, segment in zip(partition_by, segments)
    }


def _partition_sql(spec: Mapping[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{quoted(column)} = {literal(value)}' for column, value in spec.items())})"
