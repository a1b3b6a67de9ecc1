"""Feature tables: the latest features of each id and their history by run date.

A feature group is a DataFrame of an entity's id column, its time column and
feature columns; each feature column carries its category and description in
the column metadata, which Parquet keeps with the data.

Writes are column-wise upserts. For every id in the incoming group, the
incoming columns replace the stored ones (an incoming null really replaces a
stored value); other stored columns are kept; new columns widen the table.
In the latest table an older run never replaces a newer row (a backfill only
fills ids the newer run lacks). History is keyed by (id, time): it is
partitioned by the time column and only the run dates being written are
rewritten, unless the entity's time is a per-id anchor, in which case history
is one unpartitioned table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.session import store
from featurelake.sources.tables import Lake, TableContract


@dataclass(frozen=True)
class Entity:
    """What features describe: a name and its id and time columns."""

    name: str
    id_column: str
    time_column: str
    time_per_id: bool = False


def describe(column: Column | str, name: str, category: str, description: str) -> Column:
    """A feature column with its category and description attached."""
    c = F.col(column) if isinstance(column, str) else column
    return c.alias(name, metadata={"category": category, "description": description})


def merge_groups(entity: Entity, groups: Sequence[DataFrame]) -> DataFrame:
    """Combine feature groups into one row per (id, time) present in any group.

    Columns of a group that lacks a key are null. Groups built from the same
    parent should be combined with one ``select`` before calling this; each
    further group costs one full outer join on the key.
    """
    keys = [entity.id_column, entity.time_column]
    merged = groups[0]
    for group in groups[1:]:
        merged = merged.join(group, on=keys, how="full")
    metadata = {f.name: f.metadata for g in groups for f in g.schema.fields if f.metadata}
    return merged.select(
        *keys,
        *[F.col(c).alias(c, metadata=metadata.get(c, {})) for c in merged.columns if c not in keys],
    )


def _columnwise(
    stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str], newer_only: str | None
) -> DataFrame:
    """Column-wise upsert of ``incoming`` onto ``stored`` by ``keys``.

    With ``newer_only`` (a time column), an incoming row replaces a stored one
    only when its time is not older.
    """
    if stored is None:
        return incoming
    metadata = {f.name: f.metadata for f in stored.schema.fields}
    metadata.update({f.name: f.metadata for f in incoming.schema.fields if f.metadata})
    s = stored.select(*[F.col(c).alias(f"s__{c}") for c in stored.columns], F.lit(True).alias("s__present"))
    n = incoming.select(*[F.col(c).alias(f"n__{c}") for c in incoming.columns], F.lit(True).alias("n__present"))
    cond = None
    for k in keys:
        part = F.col(f"s__{k}") == F.col(f"n__{k}")
        cond = part if cond is None else cond & part
    joined = s.join(n, cond, "full")
    use_new = F.col("n__present").isNotNull()
    if newer_only:
        use_new = use_new & (
            F.col("s__present").isNull() | (F.col(f"n__{newer_only}") >= F.col(f"s__{newer_only}"))
        )
    columns = list(stored.columns) + [c for c in incoming.columns if c not in stored.columns]
    out = []
    for c in columns:
        in_s, in_n = c in stored.columns, c in incoming.columns
        if c in keys:
            value = F.coalesce(F.col(f"n__{c}"), F.col(f"s__{c}"))
        elif in_s and in_n:
            value = F.when(use_new, F.col(f"n__{c}")).otherwise(F.col(f"s__{c}"))
        elif in_n:
            value = F.when(use_new, F.col(f"n__{c}"))
        else:
            value = F.col(f"s__{c}")
        out.append(value.alias(c, metadata=metadata.get(c, {})))
    return joined.select(*out)


class FeatureStore:
    """Latest and historized feature tables of entities, stored through a ``Lake``."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark: SparkSession = lake.spark

    @staticmethod
    def latest_name(entity: Entity) -> str:
        return f"features.{entity.name}_latest"

    @staticmethod
    def history_name(entity: Entity) -> str:
        return f"features.{entity.name}_history"

    def _contract(self, df: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()) -> TableContract:
        return TableContract(df.schema, primary_key=tuple(keys), partition_by=tuple(partition_by))

    # -- writes ------------------------------------------------------------
    def write_latest(self, entity: Entity, features: DataFrame) -> None:
        name = self.latest_name(entity)
        stored = self.lake.read(name) if self.lake.exists(name) else None
        merged = _columnwise(stored, features, [entity.id_column], newer_only=entity.time_column)
        self.lake.replace(merged, name, self._contract(merged, [entity.id_column]))

    def write_history(self, entity: Entity, features: DataFrame) -> None:
        name = self.history_name(entity)
        keys = [entity.id_column, entity.time_column]
        partition_by = () if entity.time_per_id else (entity.time_column,)
        if not self.lake.exists(name):
            stored = None
        elif entity.time_per_id:
            stored = self.lake.read(name)
        else:
            # Only the run dates being written are read and rewritten (partition pruning).
            days = [r[0] for r in features.select(entity.time_column).distinct().collect()]
            stored = self.lake.read(name, merge_schema=True).where(F.col(entity.time_column).isin(days))
        merged = _columnwise(stored, features, keys, newer_only=None)
        if stored is not None and not entity.time_per_id:
            merged = self._widen_to_stored(name, merged)
        self.lake.replace(
            merged,
            name,
            self._contract(merged, keys, partition_by),
            partitions_only=not entity.time_per_id,
        )

    def _widen_to_stored(self, name: str, merged: DataFrame) -> DataFrame:
        """Keep every stored column in rewritten partitions, so the table's
        columns never shrink."""
        stored_schema = self.lake.read(name, merge_schema=True).schema
        extra = [f for f in stored_schema.fields if f.name not in merged.columns]
        return merged.select(
            *merged.columns,
            *[F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in extra],
        )

    def write(self, entity: Entity, features: DataFrame) -> None:
        """Write a merged feature group to latest and history, computing it once."""
        shared = store(features, f"{entity.name}-features")
        self.write_history(entity, shared)
        self.write_latest(entity, shared)

    # -- reads -------------------------------------------------------------
    def latest(self, entity: Entity, names: Sequence[str] | None = None) -> DataFrame:
        df = self.lake.read(self.latest_name(entity))
        return df if names is None else df.select(entity.id_column, *names)

    def history(self, entity: Entity, on=None) -> DataFrame:
        """History, or only the rows of run date ``on`` (one partition is read)."""
        df = self.lake.read(self.history_name(entity), merge_schema=True)
        keys = [entity.id_column, entity.time_column]
        df = df.select(*keys, *[c for c in df.columns if c not in keys])
        if on is None:
            return df
        return df.where(F.col(entity.time_column) == F.lit(on).cast("date"))

    def lookup(self, spine: DataFrame, entity: Entity, names: Sequence[str], spine_id: str | None = None) -> DataFrame:
        """Attach the named latest features to each spine row; ids without features get nulls."""
        spine_id = spine_id or entity.id_column
        features = self.latest(entity, names).withColumnRenamed(entity.id_column, "__fid")
        return spine.join(features, F.col(spine_id) == F.col("__fid"), "left").drop("__fid")

    def catalog(self, entities: Sequence[Entity]) -> DataFrame:
        """One row per stored feature column: name, category, Spark type and description."""
        rows = []
        for entity in entities:
            name = self.latest_name(entity)
            if not self.lake.exists(name):
                continue
            for f in self.lake.read(name).schema.fields:
                if f.name in (entity.id_column, entity.time_column):
                    continue
                rows.append(
                    (
                        f.name,
                        f.metadata.get("category"),
                        f.dataType.simpleString(),
                        f.metadata.get("description") or f.name,
                    )
                )
        schema = T.StructType(
            [
                T.StructField("feature", T.StringType()),
                T.StructField("category", T.StringType()),
                T.StructField("data_type", T.StringType()),
                T.StructField("description", T.StringType()),
            ]
        )
        return self.spark.createDataFrame(rows, schema)
