"""The load: delivered export files to raw tables, typed tables and the joined table.

``run_etl`` runs the steps in dependency order. Every step replaces its table
from its inputs (or upserts idempotently), so a load stopped at any point is
restarted by running it again from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.relational import preview
from featurelake.plans import loans as L
from featurelake.plans.schemas import (
    LOANS_CONTRACT,
    RAW_LOAN_SCHEMA,
    PAYMENT_MONTH,
    RAW_REPAYMENT_SCHEMA,
    STORED_JOINED_CONTRACT,
    STORED_REPAYMENTS_CONTRACT,
)
from featurelake.sources.csv_records import read_csv_records
from featurelake.sources.files import read_dataset
from featurelake.sources.tables import Lake, TableContract

RAW_LOANS = "bronze.tbl_loans"
LOAN_PREVIEW = "bronze.tbl_loans_preview"
RAW_REPAYMENTS = "bronze.tbl_repayments"
TYPED_LOANS = "silver.tbl_loans"
TYPED_REPAYMENTS = "silver.tbl_repayments"
REPAYMENT_QUARANTINE = "silver.tbl_repayments_quarantine"
JOINED = "silver.tbl_joined_loans_and_repayments"


def read_loan_files(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Delivered loan export files, in their delivered types: CSV with header lines, or a columnar format."""
    if fmt == "csv":
        return read_csv_records(spark, path, RAW_LOAN_SCHEMA)
    return read_dataset(spark, path, fmt)


def read_repayment_files(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Delivered repayment export files against the declared six-column schema."""
    if fmt == "csv":
        return read_csv_records(spark, path, RAW_REPAYMENT_SCHEMA)
    cols = [F.col(f.name).cast(f.dataType) for f in RAW_REPAYMENT_SCHEMA.fields]
    return read_dataset(spark, path, fmt).select(*cols)


def load_raw_loans(lake: Lake, raw: DataFrame) -> None:
    """Replace the raw loans table with every delivered row, ordered by loan date."""
    lake.overwrite(raw.orderBy(F.col("LoanDate").asc_nulls_first()), RAW_LOANS)


def write_loan_preview(lake: Lake, raw: DataFrame, n: int = 1000) -> None:
    """Replace the preview table (rows and definition) with ``n`` raw rows sorted by loan date."""
    rows = preview(raw, n, [F.col("LoanDate").asc_nulls_first()])
    lake.recreate(rows, LOAN_PREVIEW, TableContract(rows.schema))


def load_raw_repayments(lake: Lake, raw: DataFrame) -> None:
    """Replace the raw repayments table with every delivered row."""
    lake.overwrite(raw, RAW_REPAYMENTS, TableContract(RAW_REPAYMENT_SCHEMA))


def build_typed_loans(lake: Lake) -> None:
    """Typed loans (latest record per loan), checked against the loans contract."""
    lake.overwrite(L.typed_loans(lake.read(RAW_LOANS)), TYPED_LOANS, LOANS_CONTRACT)


def upsert_typed_repayments(lake: Lake, raw: DataFrame) -> None:
    """Quarantine unloadable rows, then upsert the typed rows by (LoanID, Date)."""
    lake.overwrite(L.repayment_quarantine(raw), REPAYMENT_QUARANTINE)
    lake.upsert(L.with_payment_month(L.typed_repayments(raw)), TYPED_REPAYMENTS, STORED_REPAYMENTS_CONTRACT)


def read_typed_repayments(lake: Lake) -> DataFrame:
    """The stored typed repayments, without their partition column."""
    return L.stored_repayments(lake.read(TYPED_REPAYMENTS))


def build_joined(lake: Lake) -> None:
    """Join typed loans to typed repayments into the stored joined table."""
    store_joined(lake, L.joined(lake.read(TYPED_LOANS), read_typed_repayments(lake)))


def store_joined(lake: Lake, rows: DataFrame) -> None:
    """Replace the stored joined table."""
    lake.overwrite_unshuffled(L.with_payment_month(rows), JOINED, STORED_JOINED_CONTRACT)


def read_joined(lake: Lake) -> DataFrame:
    """The stored joined table, without its partition column."""
    return lake.read(JOINED).drop(PAYMENT_MONTH)


def run_etl(lake: Lake, raw_loans: DataFrame, raw_repayments: DataFrame) -> DataFrame:
    """Raw files to raw tables, typed loans and repayments, and the joined table."""
    load_raw_loans(lake, raw_loans)
    load_raw_repayments(lake, raw_repayments)
    build_typed_loans(lake)
    upsert_typed_repayments(lake, lake.read(RAW_REPAYMENTS))
    build_joined(lake)
    return read_joined(lake)
