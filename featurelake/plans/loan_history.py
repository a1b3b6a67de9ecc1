"""Every version of each loan's record, with the days on which it was valid.

A record that differs from the loan's previous one opens a new version and closes
the old one. The stored history is partitioned by the month in which a version
began, so that an export rewrites only the months of the versions it opens or closes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.plans import jobs
from featurelake.plans import loans as L
from featurelake.plans.schemas import TYPED_LOAN_SCHEMA
from featurelake.sources.tables import Lake, TableContract

LOAN_HISTORY = "silver.tbl_loan_history"
VALUES = [f for f in TYPED_LOAN_SCHEMA.fields if f.name not in ("LoanId", "LoanReportAsOfEOD")]
HISTORY_SCHEMA = T.StructType(
    [TYPED_LOAN_SCHEMA["LoanId"], T.StructField("ValidFrom", T.DateType()), T.StructField("ValidTo", T.DateType()), *VALUES]
)
BEGUN_IN = "BegunInMonth"
HISTORY_CONTRACT = TableContract(
    T.StructType([*HISTORY_SCHEMA.fields, T.StructField(BEGUN_IN, T.IntegerType())]),
    primary_key=("LoanId", "ValidFrom"),
    partition_by=(BEGUN_IN,),
    partitions_follow_key=True,
)


def versions(records: DataFrame) -> DataFrame:
    """The versions of each loan, from typed records with the day of their export as ``ValidFrom``.

    A loan has at most one record a day, so its window is bounded by the calendar.
    """
    by_day = Window.partitionBy("LoanId").orderBy("ValidFrom")
    values = F.struct(*[f.name for f in VALUES])
    opened = records.withColumn("__opens", ~values.eqNullSafe(F.lag(values).over(by_day))).where("__opens")
    return opened.withColumn("ValidTo", F.lead("ValidFrom").over(by_day)).select(HISTORY_SCHEMA.names)


def apply_exports(lake: Lake, exports: DataFrame) -> None:
    """Bring the stored history up to date with loan exports that are no older than those applied before.

    Rows without a valid export day are left out. Applying an export again changes nothing.
    """
    typed = L.typed_records(exports).withColumnRenamed("LoanReportAsOfEOD", "ValidFrom").where("ValidFrom IS NOT NULL")
    records = typed.dropDuplicates(["LoanId", "ValidFrom"])
    if lake.exists(LOAN_HISTORY):
        known = lake.read(LOAN_HISTORY).join(records.select("LoanId").distinct(), "LoanId", "left_semi")
        records = known.select(records.columns).unionByName(records).dropDuplicates(["LoanId", "ValidFrom"])
    lake.upsert(L.with_payment_month(versions(records), "ValidFrom", BEGUN_IN), LOAN_HISTORY, HISTORY_CONTRACT)


def book_as_of(lake: Lake, day: dt.date) -> DataFrame:
    """The loan book as it was known on ``day``."""
    valid = (F.col("ValidFrom") <= F.lit(day)) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > F.lit(day)))
    return lake.read(LOAN_HISTORY).where(valid).select(HISTORY_SCHEMA.names)


def loan_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each loan's record, stored."""
    lake = jobs.new_lake(spark, "loan-history")
    apply_exports(lake, jobs.loan_export(spark, data_dir))
    return lake.read(LOAN_HISTORY).select(HISTORY_SCHEMA.names)
