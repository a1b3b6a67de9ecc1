"""Jobs over a folder of delivered exports: load, type, join and report.

Each job takes a SparkSession and the folder holding ``loan_export``,
``repayment_export`` and ``monitoring_log`` (Parquet), and returns a DataFrame.
Jobs that store a table write it under a fresh folder in the cluster's shared
folder (``spark.checkpoint.dir``) and return the table as read back.
Jobs that only need a few loan columns type just those, so the scan prunes the
rest.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.functions.dates import strict_date, strict_timestamp
from featurelake.operators.columns import cast_matching
from featurelake.operators.relational import collapse, domain, keys_where, spread_max, value_range
from featurelake.operators.windows import time_window_flags
from featurelake.operators.gaps import early_defaulters, gap_default_label
from featurelake.plans import etl
from featurelake.plans import loans as L
from featurelake.plans.schemas import DEFAULTS_CONTRACT, LOANS_CONTRACT, TOP_USERS_CONTRACT
from featurelake.session import run_dir
from featurelake.sources.files import read_dataset
from featurelake.sources.tables import Lake

DEFAULTS = "silver.tbl_defaults"
TOP_USERS = "gold.tbl_most_valuable_users"
DEFAULTS_PROPERTIES = {"Test": "test"}


# -- inputs -----------------------------------------------------------------
def loan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/loan_export.parquet")


def repayment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.read_repayment_files(spark, f"{data_dir}/repayment_export.parquet", fmt="parquet")


def monitoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/monitoring_log.parquet")


def new_lake(spark: SparkSession, job: str, env: str = "dev") -> Lake:
    return Lake(spark, run_dir(spark, job), env=env)


def typed_loans(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return L.typed_loans(loan_export(spark, data_dir), columns)


def typed_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.typed_repayments(repayment_export(spark, data_dir))


def joined_rows(spark: SparkSession, data_dir: str, loan_columns=None) -> DataFrame:
    """The joined table as a lazy plan, typing only ``loan_columns`` of the loans."""
    return L.joined(typed_loans(spark, data_dir, loan_columns), typed_repayments(spark, data_dir))


# -- load -------------------------------------------------------------------
def raw_loans_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered loan row into the raw loans table, ordered by loan date."""
    lake = new_lake(spark, "raw-loans")
    etl.load_raw_loans(lake, etl.read_loan_files(spark, f"{data_dir}/loan_export.parquet", "parquet"))
    return lake.read(etl.RAW_LOANS).orderBy(F.col("LoanDate").asc_nulls_first())


def loan_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1,000-row preview of the raw loans, sorted by loan date."""
    lake = new_lake(spark, "loan-preview")
    etl.write_loan_preview(lake, loan_export(spark, data_dir))
    return lake.read(etl.LOAN_PREVIEW).orderBy(F.col("LoanDate").asc_nulls_first())


def raw_repayments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered repayment row into the raw repayments table."""
    lake = new_lake(spark, "raw-repayments")
    etl.load_raw_repayments(lake, repayment_export(spark, data_dir))
    return lake.read(etl.RAW_REPAYMENTS)


def typed_loans_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans, latest record per loan, checked against the contract and stored."""
    lake = new_lake(spark, "typed-loans")
    lake.overwrite(typed_loans(spark, data_dir), etl.TYPED_LOANS, LOANS_CONTRACT)
    return lake.read(etl.TYPED_LOANS)


def typed_repayments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repayments upserted by (LoanID, Date); invalid rows quarantined."""
    lake = new_lake(spark, "typed-repayments")
    etl.upsert_typed_repayments(lake, repayment_export(spark, data_dir))
    return etl.read_typed_repayments(lake)


def joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans joined to typed repayments, stored under the joined contract."""
    lake = new_lake(spark, "joined")
    etl.store_joined(lake, joined_rows(spark, data_dir))
    return etl.read_joined(lake)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load, from delivered files to the joined table."""
    lake = new_lake(spark, "etl")
    raw_loans = etl.read_loan_files(spark, f"{data_dir}/loan_export.parquet", "parquet")
    return etl.run_etl(lake, raw_loans, repayment_export(spark, data_dir))


def quarantined_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw repayment rows that cannot be loaded, with the reason."""
    return L.repayment_quarantine(repayment_export(spark, data_dir))


# -- reports ----------------------------------------------------------------
def defaults_rows(spark: SparkSession, data_dir: str, base_year: int = 2015) -> DataFrame:
    loans = typed_loans(spark, data_dir, ["LoanId", "Rating", "Country", "DefaultDate"])
    return L.defaults(loans, base_year)


def defaults_table(spark: SparkSession, data_dir: str, base_year: int = 2015) -> DataFrame:
    """Loans defaulted since ``base_year`` upserted into the month-partitioned defaults table."""
    lake = new_lake(spark, "defaults")
    store_defaults(lake, spark, data_dir, base_year)
    return lake.read(DEFAULTS).select(*_defaults_contract().names)


def store_defaults(lake: Lake, spark: SparkSession, data_dir: str, base_year: int = 2015) -> None:
    lake.upsert(defaults_rows(spark, data_dir, base_year), DEFAULTS, _defaults_contract())


def _defaults_contract():
    return replace(DEFAULTS_CONTRACT, properties=dict(DEFAULTS_PROPERTIES))


def defaults_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults per month in 2019 for Estonian loans rated C."""
    return L.defaults_per_month(defaults_rows(spark, data_dir), 2019, "EE", "C")


def defaults_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults per country in 2019 for loans rated C."""
    return L.defaults_per_country(defaults_rows(spark, data_dir), 2019, "C")


def defaults_report_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years, countries and ratings a defaults report offers."""
    return L.report_domains(defaults_rows(spark, data_dir))


REPORT_LOAN_COLUMNS = ["LoanId", "PartyId"]


def borrower_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: loans repaid on, total interest, total late fees."""
    return L.borrower_totals(joined_rows(spark, data_dir, REPORT_LOAN_COLUMNS))


def top_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten borrowers who paid the most interest, stored as the top-users table."""
    lake = new_lake(spark, "top-users")
    top = L.most_valuable_users(joined_rows(spark, data_dir, REPORT_LOAN_COLUMNS), 10)
    lake.recreate(top, TOP_USERS, TOP_USERS_CONTRACT)
    return lake.read(TOP_USERS)


def unrepaid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans with no typed repayment."""
    loans = typed_loans(spark, data_dir, ["LoanId", "PartyId", "LoanDate", "Status"])
    return L.loans_without_repayments(loans, typed_repayments(spark, data_dir))


def orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repayments of loans missing from the typed loans."""
    loans = typed_loans(spark, data_dir, ["LoanId"])
    # Raw rows of known loans are left out first, so that only the few others are moved and summed.
    return L.typed_repayments(L.orphan_repayments(repayment_export(spark, data_dir), loans))


# -- labels and gaps --------------------------------------------------------
LABEL_LOAN_COLUMNS = ["LoanId", "LoanDate"]


def default_labels(spark: SparkSession, data_dir: str, gap: int = 90, horizon: int = 365, observation: int = 90) -> DataFrame:
    """Gap-based default label per loan (early defaulters and unobserved loans dropped)."""
    rows = joined_rows(spark, data_dir, LABEL_LOAN_COLUMNS)
    return gap_default_label(rows, "LoanID", "Date", "LoanDate", gap, horizon, observation)


def early_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with a 90-day payment gap within their first 90 days."""
    rows = joined_rows(spark, data_dir, LABEL_LOAN_COLUMNS)
    return early_defaulters(rows, "LoanID", "Date", "LoanDate", 90, 365, 90)


def gaps_between_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each loan's previous repayment, for every joined repayment."""
    return L.repayment_gaps(joined_rows(spark, data_dir, LABEL_LOAN_COLUMNS))


# -- scalar parsing ---------------------------------------------------------
def repayment_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct repayment date text, its parsed date and its row count."""
    raw = repayment_export(spark, data_dir)
    return raw.groupBy(F.col("Date").alias("date_text")).agg(F.count("*").alias("rows")).select(
        "date_text", strict_date("date_text").alias("parsed"), "rows"
    )


def listing_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listing time text with its timestamp and day."""
    texts = loan_export(spark, data_dir).select("ListedOnUTC").where(F.col("ListedOnUTC").isNotNull()).distinct()
    parsed = texts.withColumn("listed_at", strict_timestamp("ListedOnUTC"))
    return parsed.withColumn("listed_day", F.to_date("listed_at"))


def loan_dates_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan export row with its date-named columns (not 'Till') cast to dates."""
    return cast_matching(loan_export(spark, data_dir), "date", contains="Date", excludes="Till")


def repayment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repayment export read by its path as a columnar dataset, as stored."""
    return read_dataset(spark, f"{data_dir}/repayment_export.parquet", "parquet")


# -- single-operator views of the loan data ------------------------------------
def joined_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the joined table (one aggregate, no collect)."""
    return joined_rows(spark, data_dir, ["LoanId"]).agg(F.count("*").alias("rows"))


def loan_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last loan date of the typed loans."""
    return value_range(typed_loans(spark, data_dir, ["LoanId", "LoanDate"]), "LoanDate")


def rating_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-null ratings of the typed loans, in order."""
    return domain(typed_loans(spark, data_dir, ["LoanId", "Rating"]), "Rating", drop_null=True, sort=True)


def loans_with_long_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with at least one repayment 90 or more days after the previous one."""
    return keys_where(gaps_between_repayments(spark, data_dir), "LoanID", F.col("gap_days") >= 90)


def loan_rows_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with repayment columns dropped and identical rows collapsed:
    one row per loan with its borrower, country and rating."""
    rows = joined_rows(spark, data_dir, ["LoanId", "PartyId", "Country", "Rating"])
    return collapse(
        rows.select("LoanID", "Date", "InterestRepayment", "PartyId", "Country", "Rating"),
        ["Date", "InterestRepayment"],
    )


def longest_gap_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined repayment with its loan's longest payment gap copied onto it."""
    gaps = gaps_between_repayments(spark, data_dir)
    return spread_max(gaps.select("LoanID", "Date", "gap_days"), "LoanID", "gap_days", "longest_gap_days")


def repayment_window_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined repayment flagged for the 30, 60 and 90 days up to 2021-12-31."""
    rows = joined_rows(spark, data_dir, ["LoanId"]).select("LoanID", "Date")
    return time_window_flags(rows, "Date", dt.date(2021, 12, 31), ["30d", "60d", "90d"])


def loans_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans (id, date, amount) sorted by loan date, nulls first."""
    loans = typed_loans(spark, data_dir, ["LoanId", "LoanDate", "Amount"])
    return loans.orderBy(F.col("LoanDate").asc_nulls_first(), "LoanId")


# -- further reports -----------------------------------------------------------
def schedule_adherence(spark: SparkSession, data_dir: str, last_month: dt.date = dt.date(2021, 12, 1)) -> DataFrame:
    """Per loan and calendar month from its first payment on: principal and interest
    paid, the scheduled monthly payment and the share of it that was paid. Months
    without a payment count too, up to ``last_month`` or a repaid loan's last payment.
    Partial payers show up here months before a 90-day gap appears."""
    rows = joined_rows(spark, data_dir, ["LoanId", "MonthlyPayment", "Status"])
    paid = rows.groupBy("LoanID", F.trunc("Date", "month").alias("paid_month")).agg(
        F.sum(F.coalesce("PrincipalRepayment", F.lit(0.0)) + F.coalesce("InterestRepayment", F.lit(0.0))).alias("amount"),
        F.min("MonthlyPayment").alias("scheduled"),
        F.min("Status").alias("status"),
    )
    following = F.lead("paid_month").over(Window.partitionBy("LoanID").orderBy("paid_month"))
    end = F.when(F.col("status") == "Repaid", F.col("paid_month")).otherwise(F.greatest("paid_month", F.lit(last_month)))
    until = F.coalesce(F.add_months(following, -1), end)
    months = paid.withColumn("until", until).withColumn(
        "month", F.explode(F.sequence("paid_month", "until", F.expr("interval 1 month")))
    )
    months = months.withColumn("paid", F.when(F.col("month") == F.col("paid_month"), F.col("amount")).otherwise(0.0))
    share = F.when(F.col("scheduled") > 0, F.col("paid") / F.col("scheduled"))
    return months.select("LoanID", "month", "paid", "scheduled", share.alias("paid_share"))


def outstanding_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating (null is its own row), from each loan's latest record: loans,
    loans not repaid, principal still outstanding and loans with a default date."""
    loans = typed_loans(spark, data_dir, ["LoanId", "Rating", "Status", "PrincipalBalance", "DefaultDate"])
    return loans.groupBy("Rating").agg(
        F.count("*").alias("loans"),
        F.count_if(F.col("Status") != "Repaid").alias("open_loans"),
        F.sum(F.when(F.col("Status") != "Repaid", F.col("PrincipalBalance"))).alias("outstanding_principal"),
        F.count_if(F.col("DefaultDate").isNotNull()).alias("defaulted_loans"),
    )


def drift_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive check days with drift in the monitoring log, per
    entity: first and last day and length, to tell a blip from a lasting shift.

    The window runs per entity over its check days: one row per day, so its
    size is bounded by the calendar, not by the data volume.
    """
    log = monitoring_log(spark, data_dir).where(F.col("Is_Drift"))
    by_day = Window.partitionBy("Entity_name").orderBy("Date")
    island = F.date_sub(F.col("Date"), F.row_number().over(by_day).cast("int"))
    return (
        log.withColumn("__island", island)
        .groupBy("Entity_name", "__island")
        .agg(F.min("Date").alias("first_day"), F.max("Date").alias("last_day"), F.count("*").alias("days"))
        .drop("__island")
    )
