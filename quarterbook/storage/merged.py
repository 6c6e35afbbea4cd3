"""Incrementally updated merge-on-read tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from quarterbook.operators.places import PARTITION_SLOT, plan_partitions
from quarterbook.operators.sizing import (
    fits_broadcast,
    folder_writer,
    materialize,
    materialize_if_needed,
    union_by_name,
)
from quarterbook.schemas import TEXT
from quarterbook.storage import files
from quarterbook.storage.warehouse import Warehouse

MAX_LAYERS = 8

_FOLDER = "merged"
_PARTITION_COLUMN = "part"
_DEFINITION_FILE = "_definition.json"
_LAYER_METADATA_FILE = "_layer.json"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def year_partition(date_key: Column) -> Column:
    """Return the year partition for a yyyymmdd date key, clamping out-of-range years to 1989 or 2100."""
    return least(greatest(floor(date_key / 10000), lit(1989)), lit(2100))


@dataclass(frozen=True)
class Layer:
    """Metadata for the rows changed by merges `first` through `last`, with the table's last streaming batch ID."""

    slot: int
    first: int
    last: int
    row_count: int
    batch_id: int


class MergedTable:
    """A merge-on-read Parquet table in which each merge writes only the rows for changed keys.

    Each merge adds a layer, and each key is read from the newest layer that contains it. At `MAX_LAYERS`,
    the newest layers are compacted into one, so large older layers are rarely rewritten. Layers reuse a
    fixed set of directories, which bounds storage and file listing costs; consume a result before merging
    again. A layer is committed by writing its metadata file, so an interrupted merge is invisible to readers
    and safe to retry. Concurrent writers are not supported.

    `partition_expr` is a low-cardinality expression over the `key` columns, such as a year, that enables
    partition pruning during merges. For tables with one row per key, `group` may list key columns, such as
    a company ID, whose rows are similar and therefore compress better when shuffled together.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: StructType,
        key: Sequence[str],
        partition_expr: Column | None = None,
        group: Sequence[str] = (),
    ) -> None:
        self.spark = warehouse.spark
        self.location = warehouse.folder(_FOLDER, name)
        self.layout = layout
        self.key = list(key)
        self.group = list(group)
        self.part = coalesce(lit(partition_expr).cast("string"), lit("none"))

    def layers(self) -> list[Layer]:
        """Return the active layers, oldest first."""
        active_layers: list[Layer] = []
        for layer in sorted(
            self._written(), key=lambda layer: (layer.first, -layer.last)
        ):
            if not active_layers or layer.first > active_layers[-1].last:
                active_layers.append(layer)
        return active_layers

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._present(self.layers())

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None = None,
    ) -> None:
        """Replace the stored rows whose keys appear in `changes_df` with `merge_fn(matched_df, changes_df)`.

        `merge_fn` must return at least one row per key. On a hash collision it may also receive all rows of
        an unrelated key, which it must return unchanged. Pass the streaming `batch_id` if `merge_fn` is not
        idempotent (e.g. a sum), so that batches already committed are skipped.
        """
        layers = self._with_room()
        if not layers:
            self._add(layers, merge_fn(self._present(layers), changes_df), batch_id)
        elif batch_id is None or batch_id > layers[-1].batch_id:
            changes_df = materialize_if_needed(changes_df)
            self._add(
                layers,
                merge_fn(self._affected(layers, changes_df), changes_df),
                batch_id,
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and replace rows with existing keys. Key comparison is null-safe."""
        self._add(self._with_room(), df.hint("rebalance"))

    def compact(self) -> None:
        """Compact all layers into one so that reads no longer need a join."""
        self._fold(self.layers())

    def _affected(self, layers: Sequence[Layer], changes_df: DataFrame) -> DataFrame:
        """Return the current rows that match `changes_df` by key hash, scanning only the affected partitions."""
        key_hash = xxhash64(*self.key)
        changed_keys_df = materialize(
            changes_df.select(
                self.part.alias(_PARTITION_COLUMN), *self.group, key_hash.alias("_hash")
            ).distinct()
        )
        partition_filter = col(_PARTITION_COLUMN).isin(
            [
                row[_PARTITION_COLUMN]
                for row in changed_keys_df.select(_PARTITION_COLUMN)
                .distinct()
                .collect()
            ]
        )
        keys_df = changed_keys_df.drop(_PARTITION_COLUMN)
        is_changed = key_hash == col("_hash")
        return self._present(
            layers,
            lambda df: materialize_if_needed(
                self._sift(df.filter(partition_filter), keys_df, is_changed, "semi")
            ),
        )

    def _sift(
        self, df: DataFrame, keys: DataFrame, condition: Column, how: str
    ) -> DataFrame:
        """Semi- or anti-join `df` with `keys`, which must include the group columns and `_hash` if `group` is set."""
        if not self.group or fits_broadcast(keys):
            return df.join(keys.drop(*self.group), condition, how)
        partition_plan = plan_partitions(self.group, df, keys)
        keys = (
            partition_plan.assign(keys, "_hash")
            .drop(*self.group)
            .withColumnRenamed(PARTITION_SLOT, "_key_place")
        )
        partitioned_df = partition_plan.assign(df, xxhash64(*self.key))
        condition &= col(PARTITION_SLOT) == col("_key_place")
        # Spark would push a semi or anti join below the partition assignment, shuffling the rows twice.
        if how == "semi":
            return partitioned_df.join(keys.distinct(), condition).select(*df.columns)
        return (
            partitioned_df.join(keys, condition, "left")
            .filter(col("_key_place").isNull())
            .select(*df.columns)
        )

    def _with_room(self) -> list[Layer]:
        """Return the active layers, compacting first if `MAX_LAYERS` has been reached.

        Compaction starts at the oldest layer that is no larger than all newer layers combined, falling back
        to the two newest layers.
        """
        if len(layers := self.layers()) < MAX_LAYERS:
            return layers
        row_counts = [layer.row_count for layer in layers]
        start_candidates = (
            i
            for i in range(len(row_counts) - 1)
            if row_counts[i] <= sum(row_counts[i + 1 :])
        )
        self._fold(layers[next(start_candidates, -2) :])
        return self.layers()

    def _fold(self, layers: Sequence[Layer]) -> None:
        if len(layers) > 1:
            self._write(
                self._present(layers),
                layers[0].first,
                layers[-1].last,
                layers[-1].batch_id,
                rebalance=True,
            )

    def _add(
        self, layers: Sequence[Layer], df: DataFrame, batch_id: int | None = None
    ) -> None:
        version, previous_batch_id = (
            (layers[-1].last + 1, layers[-1].batch_id) if layers else (1, -1)
        )
        self._write(
            df, version, version, previous_batch_id if batch_id is None else batch_id
        )

    def _write(
        self,
        df: DataFrame,
        first_version: int,
        last_version: int,
        batch_id: int,
        rebalance: bool = False,
    ) -> None:
        """Write a layer, overwriting the largest superseded layer or, if there is none, using an empty slot."""
        row_counts_by_slot = {layer.slot: layer.row_count for layer in self._written()}
        free_slots = set(range(MAX_LAYERS + 1)) - {
            layer.slot for layer in self.layers()
        }
        slot = max(
            sorted(free_slots), key=lambda slot: row_counts_by_slot.get(slot, -1)
        )
        df = df.select(*self.layout.names, self.part.alias(_PARTITION_COLUMN))
        writer = folder_writer(
            df.hint("rebalance", _PARTITION_COLUMN) if rebalance else df,
            _PARTITION_COLUMN,
        ).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self._folder(slot))
        layer = Layer(
            slot, first_version, last_version, self._stored(slot).count(), batch_id
        )
        if not files.exists(self.spark, path := f"{self.location}/{_DEFINITION_FILE}"):
            files.write_text(
                self.spark,
                path,
                json.dumps({"columns": self.layout.jsonValue(), "key": self.key}),
            )
        files.write_text(
            self.spark,
            f"{self._folder(slot)}/{_LAYER_METADATA_FILE}",
            json.dumps(asdict(layer)),
        )

    def _present(
        self,
        layers: Sequence[Layer],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the rows not superseded by a newer layer.

        The oldest layer is not shuffled if the keys of the newer layers can be broadcast.
        """
        if not layers:
            return self.spark.read.schema(self.layout).parquet()
        df = prefilter(
            union_by_name(
                self._stored(layer.slot).withColumn("_layer", lit(layer.last))
                for layer in layers
            )
        )
        if len(layers) > 1:
            newer_df = df.filter(col("_layer") > layers[0].last)
            key = struct(*self.key).alias("_key")
            if self.group:
                key_hash = xxhash64(*self.key).alias("_hash")
                newer_df = newer_df.select(
                    *self.group, key, key_hash, col("_layer").alias("_newest")
                )
            else:
                newer_df = newer_df.groupBy(key).agg(F.max("_layer").alias("_newest"))
            is_superseded = (struct(*self.key) == col("_key")) & (
                col("_layer") < col("_newest")
            )
            df = self._sift(df, newer_df, is_superseded, "anti")
        return df.select(*self.layout.names)

    def _folder(self, slot: int) -> str:
        return f"{self.location}/slot{slot}"

    def _stored(self, slot: int) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.layout, StructField(_PARTITION_COLUMN, TEXT)])
        ).parquet(self._folder(slot))

    def _written(self) -> list[Layer]:
        metadata_paths = files.glob_paths(
            self.spark, self.location, f"slot*/{_LAYER_METADATA_FILE}"
        )
        return [
            Layer(**json.loads(files.read_text(self.spark, path)))
            for path in metadata_paths
        ]


def register_merged_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each merged table in the warehouse as a temporary view."""
    for path in files.glob_paths(
        warehouse.spark, warehouse.folder(_FOLDER), f"*/{_DEFINITION_FILE}"
    ):
        name = path.split("/")[-2]
        definition = json.loads(files.read_text(warehouse.spark, path))
        table = MergedTable(
            warehouse,
            name,
            StructType.fromJson(definition["columns"]),
            definition["key"],
        )
        table.read().createOrReplaceTempView(name)
