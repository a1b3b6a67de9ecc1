"""Loan data: typing raw exports, the joined table and the reports on it.

Every function takes and returns DataFrames; nothing here triggers an action.
Callers that need only some loan columns pass them in ``columns`` so the scan
reads no more than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions.dates import strict_date, strict_timestamp
from featurelake.operators import relational
from featurelake.operators.columns import flag_present, since_year, where_equal
from featurelake.operators.gaps import event_gap
from featurelake.plans.schemas import (
    LOAN_DATE_COLUMNS,
    PAYMENT_MONTH,
    RAW_REPAYMENT_SCHEMA,
    TYPED_LOAN_SCHEMA,
    TYPED_REPAYMENT_SCHEMA,
)

REPAYMENT_AMOUNTS = ["PrincipalRepayment", "InterestRepayment", "LateFeesRepayment"]


# -- loans ------------------------------------------------------------------
def typed_loans(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each loan's latest exported record, typed.

    ``ReportAsOfEOD`` becomes the date ``LoanReportAsOfEOD``; every column whose
    name has ``Date`` but not ``Till`` becomes a date (strict ``YYYY-MM-DD``);
    ``ListedOnUTC`` becomes a timestamp. ``columns`` limits the typed output
    (``LoanId`` is always kept).
    """
    wanted = [f.name for f in TYPED_LOAN_SCHEMA.fields] if columns is None else list(columns)
    if "LoanId" not in wanted:
        wanted = ["LoanId"] + wanted
    raw_names = ["ReportAsOfEOD" if c == "LoanReportAsOfEOD" else c for c in wanted]
    needed = list(dict.fromkeys(["LoanId", "ReportAsOfEOD", *raw_names]))
    return typed_records(relational.latest_per_key(raw.select(*needed), "LoanId", "ReportAsOfEOD"), wanted)


def typed_records(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every exported loan record, typed as ``typed_loans`` describes."""
    wanted = [f.name for f in TYPED_LOAN_SCHEMA.fields] if columns is None else list(columns)
    raw_names = ["ReportAsOfEOD" if c == "LoanReportAsOfEOD" else c for c in wanted]
    casts = {}
    for name in raw_names:
        if name in LOAN_DATE_COLUMNS:
            casts[name] = strict_date(name)
        elif name == "ListedOnUTC":
            casts[name] = strict_timestamp(name)
    typed = raw.withColumns(casts) if casts else raw
    typed = typed.withColumn("LoanReportAsOfEOD", strict_date("ReportAsOfEOD"))
    return typed.select(*wanted)


# -- repayments -------------------------------------------------------------
def _valid_repayment(raw: DataFrame):
    return F.col("LoanID").isNotNull() & strict_date("Date").isNotNull()


def repayment_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be loaded: ``null_key`` (no LoanID) or ``bad_date``."""
    cols = [f.name for f in RAW_REPAYMENT_SCHEMA.fields]
    reason = F.when(F.col("LoanID").isNull(), F.lit("null_key")).otherwise(F.lit("bad_date"))
    return raw.select(*cols).where(~_valid_repayment(raw)).withColumn("reason", reason)


def repayments_by_export(raw: DataFrame) -> DataFrame:
    """Valid repayments with typed dates, amounts summed per loan, day and export; exact repeats count once.

    Rows move once, to the task of their loan and day: what follows per loan and day needs no further shuffle.
    """
    cols = [f.name for f in RAW_REPAYMENT_SCHEMA.fields]
    valid = raw.select(*cols).where(_valid_repayment(raw)).withColumn("Date", strict_date("Date"))
    # Keys are typed dates, so this and what follows are hash aggregates.
    return valid.repartition("LoanID", "Date").dropDuplicates(cols).groupBy(
        "LoanID", "Date", strict_date("ReportAsOfEOD").alias("ReportAsOfEOD")
    ).agg(*[F.sum(c).alias(c) for c in REPAYMENT_AMOUNTS])


def typed_repayments(raw: DataFrame) -> DataFrame:
    """One row per (LoanID, Date) from the rows of its latest export, amounts summed.

    Invalid rows are left out (see ``repayment_quarantine``); exact repeats
    count once. Rows are spread by loan and day, so a loan that holds a large
    share of the rows never lands whole on one task.
    """
    latest = repayments_by_export(raw).groupBy("LoanID", "Date").agg(
        F.max("ReportAsOfEOD").alias("ReportAsOfEOD"),
        *[F.max_by(c, "ReportAsOfEOD").alias(c) for c in REPAYMENT_AMOUNTS],
    )
    return latest.select("ReportAsOfEOD", "LoanID", "Date", *REPAYMENT_AMOUNTS)


def with_payment_month(df: DataFrame, date: str = "Date", name: str = PAYMENT_MONTH) -> DataFrame:
    """Add the month (yyyymm) of a date: the stored repayments are partitioned by that of the payment."""
    day = F.col(date)
    return df.withColumn(name, (F.year(day) * 100 + F.month(day)).cast("int"))


def stored_repayments(df: DataFrame) -> DataFrame:
    """The six typed repayment columns of a stored repayments table."""
    return df.select(*[f.name for f in TYPED_REPAYMENT_SCHEMA.fields])


# -- joined -----------------------------------------------------------------
def joined(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Typed repayments of known loans with their loan's columns, one key column
    ``LoanID`` (exact, case-sensitive match)."""
    return relational.join_events(loans, repayments, key="LoanID", entity_key="LoanId")


def loans_without_repayments(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Typed loans with no typed repayment (they drop out of the joined table)."""
    keys = repayments.select(F.col("LoanID").alias("LoanId")).where(F.col("LoanId").isNotNull())
    return relational.exclude(loans.select("LoanId", "PartyId", "LoanDate", "Status"), keys, "LoanId")


def orphan_repayments(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Typed repayments whose loan is missing from the typed loans."""
    keys = loans.select(F.col("LoanId").alias("LoanID"))
    return relational.exclude(repayments, keys, "LoanID").select(
        *[f.name for f in TYPED_REPAYMENT_SCHEMA.fields]
    )


def repayment_gaps(joined_rows: DataFrame) -> DataFrame:
    """Per joined repayment: days since the loan's previous repayment (0 for the
    first) and days since the loan date."""
    gaps = event_gap(joined_rows.select("LoanID", "Date", "LoanDate"), "LoanID", "Date")
    return gaps.select(
        "LoanID",
        "Date",
        F.col("gap_days").cast("int").alias("gap_days"),
        F.datediff("Date", "LoanDate").alias("days_from_start"),
    )


# -- reports ----------------------------------------------------------------
def borrower_totals(joined_rows: DataFrame) -> DataFrame:
    """Per borrower: distinct loans repaid on, total interest and late fees."""
    return joined_rows.groupBy("PartyId").agg(
        F.count_distinct("LoanID").alias("Loans"),
        F.sum("InterestRepayment").alias("TotalInterestRepayment"),
        F.sum("LateFeesRepayment").alias("TotalLateFeesRepayment"),
    )


def most_valuable_users(joined_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` borrowers who paid the most interest, ties by PartyId."""
    return relational.top_k(borrower_totals(joined_rows), "TotalInterestRepayment", k, ["PartyId"])


def defaults(loans: DataFrame, base_year: int = 2015) -> DataFrame:
    """Loans that defaulted on or after 1 January of ``base_year``."""
    flagged = flag_present(since_year(loans, "DefaultDate", base_year), "DefaultDate", "Defaulted")
    return flagged.select(
        F.col("LoanId").alias("LoanID"),
        "Rating",
        "Country",
        "Defaulted",
        F.year("DefaultDate").alias("Year"),
        F.month("DefaultDate").alias("Month"),
    )


def defaults_per_month(defaults_rows: DataFrame, year: int, country: str, rating: str) -> DataFrame:
    """Defaults per month for one year, country and rating, largest first."""
    chosen = where_equal(defaults_rows, Year=year, Country=country, Rating=rating)
    return chosen.groupBy("Month").agg(F.count("*").alias("Defaults")).orderBy(F.desc("Defaults"), "Month")


def defaults_per_country(defaults_rows: DataFrame, year: int, rating: str) -> DataFrame:
    """Defaults per country for one year and rating, largest first."""
    chosen = where_equal(defaults_rows, Year=year, Rating=rating)
    return chosen.groupBy("Country").agg(F.count("*").alias("Defaults")).orderBy(
        F.desc("Defaults"), F.col("Country").asc_nulls_first()
    )


def report_domains(defaults_rows: DataFrame) -> DataFrame:
    """The choices a defaults report offers: each year from the first to the last
    default year, the countries present and the ratings present (ranked)."""
    years = (
        defaults_rows.agg(F.min("Year").alias("lo"), F.max("Year").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("y"))
        .select(F.lit("year").alias("dimension"), F.col("y").cast("string").alias("value"))
    )
    countries = relational.domain(defaults_rows, "Country").select(
        F.lit("country").alias("dimension"), F.col("Country").alias("value")
    )
    ratings = relational.domain(defaults_rows, "Rating").select(
        F.lit("rating").alias("dimension"), F.col("Rating").alias("value")
    )
    # The window ranks distinct grades only (a handful of values), never loan rows.
    ranked = ratings.withColumn(
        "ord", F.row_number().over(Window.orderBy("value")).cast("int")
    )
    no_ord = F.lit(None).cast("int").alias("ord")
    return years.select("dimension", "value", no_ord).unionByName(
        countries.select("dimension", "value", no_ord)
    ).unionByName(ranked)

