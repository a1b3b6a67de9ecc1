"""Layered tables: contracts, checked writes and keyed upserts.

A table is named ``layer.table`` (``bronze.tbl_loans``) and lives in one
environment (dev, test, prod). ``Lake`` resolves the name to the database
``{env}_{layer}`` and the folder ``{root}/{env}/{layer}/{table}``, registers it
in the session catalog and keeps the table's contract (key, partitions,
properties) in a small ``_contract.json`` file beside the data so it survives
the session.

Whatever replaces stored rows is staged first: the new rows are written whole
to a sibling folder, in the table's layout, and only then over the table. A
write that fails leaves the table as it was, and a later call that finds a
complete staged copy but an incomplete table finishes the replace, so a
job stopped at any point can simply be run again. This is single-writer: two
jobs must not upsert the same table at once.

When a table's partitions follow its key (a key can never move to another
partition), an upsert reads and rewrites only the partitions its batch
touches; otherwise the whole table is rewritten, which is what removes a
partition that every key has left.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.sources import fs

LOG = logging.getLogger("featurelake")
CONTRACT_FILE = "_contract.json"
STAGED_SUFFIX = "__staged"


class ContractViolation(ValueError):
    """A batch does not satisfy its table contract; ``rule`` names the failed check."""

    def __init__(self, rule: str, detail: str):
        super().__init__(f"{rule}: {detail}")
        self.rule = rule
        self.detail = detail


@dataclass(frozen=True)
class TableContract:
    """Fields, primary key, partition columns and properties of a table."""

    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    properties: dict[str, str] = field(default_factory=dict)
    # True when a key's partition never changes (the partition columns are
    # derived from the key): upserts then rewrite only the partitions touched.
    partitions_follow_key: bool = False

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def union(self, other: "TableContract", key: tuple[str, ...]) -> "TableContract":
        """Fields of both contracts, with one copy of each key column (the first's spelling)."""
        seen = {name.lower() for name in self.names}
        fields = list(self.schema.fields) + [
            f for f in other.schema.fields if f.name.lower() not in seen
        ]
        return TableContract(T.StructType(fields), primary_key=key)


def _record(contract: TableContract | None, schema: T.StructType) -> dict:
    return {
        "schema": schema.jsonValue(),
        "primary_key": list(contract.primary_key) if contract else [],
        "partition_by": list(contract.partition_by) if contract else [],
        "properties": dict(contract.properties) if contract else {},
        "partitions_follow_key": bool(contract.partitions_follow_key) if contract else False,
    }


def _clustered(df: DataFrame, contract: TableContract | None) -> DataFrame:
    """Cluster rows by partition value before a partitioned write. The rebalance
    hint lets adaptive execution merge small partitions into one task and split
    large ones, so each partition gets a few right-sized files instead of one
    file per task."""
    return df.hint("rebalance", *contract.partition_by) if contract and contract.partition_by else df


def _lower_map(schema: T.StructType) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in schema.fields}


def check_schema(df: DataFrame, contract: TableContract) -> DataFrame:
    """Match ``df``'s columns to the contract (names ignoring case, types exactly)
    and return them in contract order and spelling. Raises ``ContractViolation``."""
    have = _lower_map(df.schema)
    want = _lower_map(contract.schema)
    missing = [f.name for f in contract.schema.fields if f.name.lower() not in have]
    if missing:
        raise ContractViolation("missing_column", f"columns not in batch: {missing}")
    extra = [f.name for f in df.schema.fields if f.name.lower() not in want]
    if extra:
        raise ContractViolation("extra_column", f"columns not in contract: {extra}")
    wrong = [
        f"{f.name}: {have[f.name.lower()].dataType.simpleString()} != {f.dataType.simpleString()}"
        for f in contract.schema.fields
        if have[f.name.lower()].dataType != f.dataType
    ]
    if wrong:
        raise ContractViolation("wrong_type", "; ".join(wrong))
    return df.select([F.col(have[f.name.lower()].name).alias(f.name) for f in contract.schema.fields])


def check_rows(df: DataFrame, contract: TableContract) -> None:
    """Check nulls in non-null fields and null or duplicate keys.

    Nulls are counted first, which moves no rows. Only a batch without them is counted per key
    (Spark combines the counts map-side, so a hot key costs little).
    """
    non_null = [f.name for f in contract.schema.fields if not f.nullable]
    key = list(contract.primary_key)
    if not key and not non_null:
        return
    any_null = F.lit(False)
    for name in key:
        any_null = any_null | F.col(name).isNull()
    nulls = [F.count_if(F.col(name).isNull()).alias(f"null_{i}") for i, name in enumerate(non_null)]
    row = df.agg(*nulls, F.count_if(any_null).alias("null_key")).first()
    for i, name in enumerate(non_null):
        if row[f"null_{i}"]:
            raise ContractViolation("null_value", f"{row[f'null_{i}']} nulls in non-null {name}")
    if row["null_key"]:
        raise ContractViolation("null_key", f"{row['null_key']} rows with a null key {key}")
    if key:
        most = df.groupBy(*key).count().agg(F.max("count")).first()[0]
        if most and most > 1:
            raise ContractViolation("duplicate_key", f"key {key} repeats up to {most} times")


def validate(df: DataFrame, contract: TableContract) -> DataFrame:
    """All contract checks, run before anything is written.

    The checked batch is persisted (memory, spilling to disk) so the checks and
    the write that follows compute it once; a lost executor's share is simply
    recomputed from the lineage. Callers release it with ``unpersist``.
    """
    checked = check_schema(df, contract)
    if contract.primary_key or any(not f.nullable for f in contract.schema.fields):
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            check_rows(checked, contract)
        except ContractViolation:
            checked.unpersist()
            raise
    return checked


def _contract(schema: T.StructType, record: dict) -> TableContract:
    """The contract that a stored record and the rows' schema describe."""
    return TableContract(
        schema,
        primary_key=tuple(record.get("primary_key", ())),
        partition_by=tuple(record.get("partition_by", ())),
        properties=record.get("properties", {}),
        partitions_follow_key=record.get("partitions_follow_key", False),
    )


class Lake:
    """Tables of one environment under a storage root."""

    def __init__(self, spark: SparkSession, root: str, env: str = "dev", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.env = env
        self.fmt = fmt

    # -- names -------------------------------------------------------------
    @staticmethod
    def _split(name: str) -> tuple[str, str]:
        parts = name.split(".")
        if len(parts) != 2 or not all(parts):
            raise ValueError(f"table names are 'layer.table', got {name!r}")
        return parts[0], parts[1]

    def path(self, name: str) -> str:
        layer, table = self._split(name)
        return f"{self.root}/{self.env}/{layer}/{table}"

    def qualified(self, name: str) -> str:
        layer, table = self._split(name)
        return f"{self.env}_{layer}.{table}"

    def exists(self, name: str) -> bool:
        self._recover(name)
        return fs.is_complete(self.spark, self.path(name))

    # -- reads -------------------------------------------------------------
    def read(self, name: str, merge_schema: bool = False) -> DataFrame:
        """Rows of ``layer.table`` in this environment; an unknown name is an error.
        ``merge_schema`` reconciles partitions written with different columns."""
        if not self.exists(name):
            raise KeyError(f"no table {name!r} in environment {self.env!r}")
        reader = self.spark.read.format(self.fmt)
        schema = (self.contract_of(name) or {}).get("schema")
        if schema and self.fmt == "parquet":
            # The recorded schema has every column, so that no file needs to be opened for it.
            reader = reader.schema(T.StructType.fromJson(schema))
        elif merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.load(self.path(name))

    def contract_of(self, name: str) -> dict | None:
        text = fs.read_text(self.spark, f"{self.path(name)}/{CONTRACT_FILE}")
        return json.loads(text) if text else None

    def properties(self, name: str) -> dict[str, str]:
        stored = self.contract_of(name)
        return dict(stored.get("properties", {})) if stored else {}

    # -- writes ------------------------------------------------------------
    def _ensure_database(self, name: str) -> None:
        layer, _ = self._split(name)
        location = f"{self.root}/{self.env}/{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.env}_{layer}` LOCATION '{location}'")

    def _register(self, name: str, contract: TableContract | None, schema: T.StructType) -> None:
        """Register the stored folder in the session catalog and record its contract."""
        qualified = self.qualified(name)
        path = self.path(name)
        properties = dict(contract.properties) if contract else {}
        fs.write_text(self.spark, f"{path}/{CONTRACT_FILE}", json.dumps(_record(contract, schema)))
        if self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"DROP TABLE {qualified}")
        if contract and contract.partition_by:
            # Columns are stated, since a table without rows has no file to tell them.
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            by = ", ".join(f"`{c}`" for c in contract.partition_by)
            self.spark.sql(f"CREATE TABLE {qualified} ({columns}) USING {self.fmt} PARTITIONED BY ({by}) LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        else:
            self.spark.catalog.createTable(qualified, path=path, source=self.fmt)
        if properties:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({props})")

    def _save(self, df: DataFrame, path: str, mode: str, contract: TableContract | None, **options) -> None:
        if self.fmt == "parquet":
            options["compression"] = "zstd"
        writer = df.write.format(self.fmt).mode(mode).options(**options)
        if contract and contract.partition_by:
            writer = writer.partitionBy(*contract.partition_by)
        writer.save(path)

    def _write(self, df: DataFrame, name: str, mode: str, contract: TableContract | None) -> None:
        self._ensure_database(name)
        known = T.StructType.fromJson((self.contract_of(name) or {}).get("schema") or T.StructType([]).jsonValue()) if mode == "append" else []
        self._save(_clustered(df, contract), self.path(name), mode, contract)
        had = {f.name.lower() for f in known}
        self._register(name, contract, T.StructType([*known, *[f for f in df.schema if f.name.lower() not in had]]))

    def _check_existing(self, name: str, contract: TableContract) -> None:
        if not fs.is_complete(self.spark, self.path(name)):
            return
        stored = self.spark.read.format(self.fmt).load(self.path(name)).schema
        have = {f.name.lower(): f.dataType for f in stored.fields}
        want = {f.name.lower(): f.dataType for f in contract.schema.fields}
        if have != want:
            raise ContractViolation(
                "definition_changed",
                f"existing table {name} has {sorted(have)} typed differently from the contract",
            )

    def overwrite(self, df: DataFrame, name: str, contract: TableContract | None = None) -> None:
        """Replace every row. With a contract, the batch is checked first and an
        existing table must already have the contract's columns and types."""
        self._recover(name)
        if contract is None:
            LOG.warning("writing %s without a contract; schema seen: %s", name, df.schema.simpleString())
            self.replace(df, name, None)
            return
        checked = validate(df, contract)
        try:
            self._check_existing(name, contract)
            self.replace(checked, name, contract)
        finally:
            checked.unpersist()

    def overwrite_unshuffled(self, df: DataFrame, name: str, contract: TableContract) -> None:
        """``overwrite`` for wide rows, which are costly to move: each task writes its own rows to all partitions.

        A partition so gets a file per task. The written rows are checked before they become the table, which
        saves keeping them for the checks.
        """
        rows, path = check_schema(df, contract), self.path(name)
        stored = self.exists(name)
        # A table's staged copy can be published after a stop; the first rows of a new table must pass the checks before.
        staged = path + (STAGED_SUFFIX if stored else f"__new_{uuid.uuid4().hex[:12]}")
        self._save(rows, staged, "overwrite", contract)
        written = self.spark.read.format(self.fmt).schema(rows.schema).load(staged)
        try:
            check_rows(written, contract)
            self._check_existing(name, contract)
        except ContractViolation:
            fs.delete(self.spark, staged)
            raise
        if stored:
            record = _record(contract, rows.schema) | {"partitions_only": False}
            fs.write_text(self.spark, f"{staged}/{CONTRACT_FILE}", json.dumps(record))
            self._publish(name, contract, record)
        elif fs.exists(self.spark, path):  # left by a write that failed
            self._write(written, name, "overwrite", contract)
        else:
            self._ensure_database(name)
            fs.rename(self.spark, staged, path)
            self._register(name, contract, rows.schema)
        fs.delete(self.spark, staged)

    def recreate(self, df: DataFrame, name: str, contract: TableContract) -> None:
        """Replace the definition as well as the rows; the old definition is not checked."""
        self._recover(name)
        checked = validate(df, contract)
        try:
            self.replace(checked, name, contract)
        finally:
            checked.unpersist()

    def append(self, df: DataFrame, name: str, contract: TableContract | None = None) -> None:
        """Add rows; existing rows are untouched and no key check is made."""
        if contract is not None:
            df = check_schema(df, contract)
            self._check_existing(name, contract)
        elif self.exists(name):
            record = fs.read_text(self.spark, f"{self.path(name)}/{CONTRACT_FILE}")
            contract = _contract(df.schema, json.loads(record)) if record else None
        self._write(df, name, "append", contract)

    def upsert(self, df: DataFrame, name: str, contract: TableContract) -> None:
        """Replace whole rows whose key exists, insert the rest; never delete.

        The merged table is written to a staging folder first, then copied over
        the table; re-running with the same batch changes nothing.
        """
        if not contract.primary_key:
            raise ValueError("an upsert needs a primary key")
        checked = validate(df, contract)
        try:
            if not self.exists(name):
                self._write(checked, name, "overwrite", contract)
                return
            self._check_existing(name, contract)
            key = list(contract.primary_key)
            stored = self.read(name).select(*contract.names)
            touched = self._touched_partitions(checked, contract)
            if touched is not None:
                stored = stored.where(touched)
            kept = stored.join(checked.select(*key), on=key, how="left_anti").select(*contract.names)
            self.replace(kept.unionByName(checked), name, contract, partitions_only=touched is not None)
        finally:
            checked.unpersist()

    def _touched_partitions(self, df: DataFrame, contract: TableContract):
        """A filter on the partitions ``df`` writes to, when keys never move
        between partitions; None otherwise. The distinct partition values are a
        short list (one per partition), so they are collected."""
        if not (contract.partition_by and contract.partitions_follow_key):
            return None
        return self._partitions_of(df, contract)

    @staticmethod
    def _partitions_of(df: DataFrame, contract: TableContract):
        """A filter on the partitions that ``df`` has rows in."""
        cond = F.lit(False)
        for row in df.select(*contract.partition_by).distinct().collect():
            match = F.lit(True)
            for c in contract.partition_by:
                match = match & F.col(c).eqNullSafe(F.lit(row[c]))
            cond = cond | match
        return cond

    def delete_keys(self, keys: DataFrame, name: str) -> tuple[int, int]:
        """Delete the stored rows whose value is in ``keys``, a DataFrame of one column, and return the rows before and after.

        The column's name is matched ignoring case, its values exactly. Only partitions with such rows are rewritten,
        unless one would be left empty: rewriting the whole table removes it.
        """
        stored, key = self.read(name, merge_schema=True), keys.columns[0]
        gone = stored.join(keys, key, "left_semi")
        before, deleted = stored.count(), gone.count()
        if deleted:
            contract = _contract(stored.schema, self.contract_of(name) or {})
            kept = stored.join(keys, key, "left_anti")
            by, partitions_only = list(contract.partition_by), False
            if by and gone.select(*by).distinct().join(kept.select(*by).distinct(), by, "left_anti").isEmpty():
                kept, partitions_only = kept.where(self._partitions_of(gone, contract)), True
            self.replace(kept.select(stored.columns), name, contract, partitions_only)
        return before, before - deleted

    def replace_keys(self, rows: DataFrame, keys: DataFrame, name: str, contract: TableContract) -> None:
        """Make the stored rows of every key in ``keys`` exactly ``rows``'s rows for
        it: keys absent from ``rows`` lose their rows, other keys are untouched.
        The key is ``keys``'s columns (the table's primary key or a coarser one)."""
        key = list(keys.columns)
        checked = validate(rows, contract)
        # Several steps below use the rows and the keys, so both are computed once.
        if not checked.is_cached:
            checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        keys = keys.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not self.exists(name):
                self._write(checked, name, "overwrite", contract)
                return
            stored = self.read(name).select(*contract.names)
            # With partitions that follow the key, ``keys`` carries the partition
            # columns and only the partitions it names are read and rewritten.
            touched = self._touched_partitions(keys, contract) if set(contract.partition_by) <= set(key) else None
            if touched is not None:
                stored = stored.where(touched)
            merged = lambda rows: rows.join(keys, on=key, how="left_anti").select(*contract.names).unionByName(checked)
            by = list(contract.partition_by)
            # Only a partition for which no new row comes can lose its last one.
            if touched is not None and not keys.select(*by).join(checked.select(*by), by, "left_anti").isEmpty():
                partitions = lambda rows: rows.select(*by).distinct().count()
                if partitions(merged(stored)) < partitions(stored.unionByName(checked)):
                    # A partition loses its last row; only rewriting the whole table removes it.
                    stored, touched = self.read(name).select(*contract.names), None
            self.replace(merged(stored), name, contract, partitions_only=touched is not None)
        finally:
            keys.unpersist()
            checked.unpersist()

    def replace(
        self, df: DataFrame, name: str, contract: TableContract | None, partitions_only: bool = False
    ) -> None:
        """Replace the table with ``df``, which may read the table itself.

        ``df`` is written to the staging folder first and the table is then
        rewritten from there. With ``partitions_only`` only the partitions
        present in ``df`` are replaced (the others are left as they are).
        """
        if not self.exists(name):
            # Nothing stored yet, so ``df`` cannot be reading the table: write it directly.
            self._write(df, name, "overwrite", contract)
            return
        staged = self.path(name) + STAGED_SUFFIX
        self._close_staged(name)
        self._save(_clustered(df, contract), staged, "overwrite", contract)
        record = _record(contract, df.schema) | {"partitions_only": bool(partitions_only and contract.partition_by)}
        fs.write_text(self.spark, f"{staged}/{CONTRACT_FILE}", json.dumps(record))
        self._publish(name, contract, record)
        fs.delete(self.spark, staged)

    def _publish(self, name: str, contract: TableContract | None, record: dict) -> None:
        """Write the staged rows over the table or over the partitions they hold, then mark the staged copy as done.

        The staged files are laid out as the table's, so that they are copied without a shuffle.
        """
        reader = self.spark.read.format(self.fmt)
        if "schema" in record:
            reader = reader.schema(T.StructType.fromJson(record["schema"]))
        rows = reader.load(self.path(name) + STAGED_SUFFIX)
        if "schema" in record:
            rows = rows.select([F.col(f["name"]).alias(f["name"], metadata=f["metadata"]) for f in record["schema"]["fields"]])
        self._ensure_database(name)
        overwrite = "dynamic" if record.get("partitions_only") else "static"
        self._save(rows, self.path(name), "overwrite", contract, partitionOverwriteMode=overwrite)
        self._register(name, contract, rows.schema)
        self._close_staged(name)

    def _close_staged(self, name: str) -> None:
        """Mark a staged copy, if there is one, as not to be published (again)."""
        staged = self.path(name) + STAGED_SUFFIX
        if fs.exists(self.spark, staged):
            fs.write_text(self.spark, f"{staged}/{CONTRACT_FILE}", "{}")

    def _recover(self, name: str) -> None:
        """Finish a replace that stopped after staging, whatever it had done to the table by then.

        The record beside the staged rows is written when they are complete and emptied once they are published.
        """
        staged = self.path(name) + STAGED_SUFFIX
        if not fs.is_complete(self.spark, staged):
            return
        text = fs.read_text(self.spark, f"{staged}/{CONTRACT_FILE}")
        record = json.loads(text) if text else {}
        if record or (text is None and not fs.is_complete(self.spark, self.path(name))):
            stored = self.spark.read.format(self.fmt).load(staged)
            self._publish(name, _contract(stored.schema, record), record)
