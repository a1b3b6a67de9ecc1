"""Loan feature groups and the feature jobs.

Groups, all keyed by ``LoanId`` and ``run_date``:

* personal: demographic codes, age group, country and employment text;
* finance: income, liabilities, refinancing, debt-to-income, free cash;
* loans: terms, history, amount not granted, maturity delay and the label;
* interest windows: interest repaid in the trailing 30, 60 and 90 days;
* repayment counts: repayments in trailing windows, anchored on the run date
  or on each loan's own anchor date.

The static groups cover the labelled loans (``gap_default_label``) and take
the loan's current attributes; ``run_date`` stamps them without filtering the
input, so a backfill is not point-in-time for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.functions.buckets import bucket_index, bucket_label
from featurelake.operators.columns import within_days
from featurelake.operators.gaps import gap_default_label
from featurelake.operators.windows import trailing, window_name
from featurelake.sources.feature_store import Entity, describe, merge_groups

LOANS = Entity("loans", "LoanId", "run_date")
LOANS_DYNAMIC = Entity("loans_dynamic", "LoanId", "run_date", time_per_id=True)

WINDOWS = ("30d", "60d", "90d")
MATURITY_SHIFT_DAYS = 1825

# Null fills of the personal group, by column.
PERSONAL_FILLS = {
    "Gender": 0,
    "LanguageCode": 0,
    "Education": -1,
    "MaritalStatus": -1,
    "EmploymentStatus": -1,
    "OccupationArea": -1,
    "HomeOwnershipType": -1,
    "AgeGroup": "X",
    "Country": "X",
    "NrOfDependants": "-1",
    "EmploymentDurationCurrentEmployer": "X",
    "WorkExperience": "X",
}

PERSONAL_DESCRIPTIONS = {
    "Gender": "Gender code of the borrower",
    "LanguageCode": "Language code of the borrower",
    "Education": "Education level code",
    "MaritalStatus": "Marital status code",
    "EmploymentStatus": "Employment status code",
    "OccupationArea": "Occupation area code",
    "HomeOwnershipType": "Home ownership type code",
    "AgeGroup": "Five-year age group of the borrower",
    "Country": "Country of the borrower",
    "NrOfDependants": "Number of dependants",
    "EmploymentDurationCurrentEmployer": "Time with the current employer",
    "WorkExperience": "Total work experience",
}

FINANCE_FEATURES = {
    "IncomeTotal": "Total monthly income",
    "LiabilitiesTotal": "Total monthly liabilities",
    "RefinanceLiabilities": "Number of liabilities refinanced",
    "DebtToIncome": "Debt to income ratio in percent",
    "FreeCash": "Free cash after liabilities",
}

# Loan features filled with 0 after casting to double.
LOAN_DOUBLE_FEATURES = {
    "VerificationType": "Income verification type",
    "Interest": "Annual interest rate in percent",
    "LoanDuration": "Loan term in months",
    "MonthlyPayment": "Scheduled monthly payment",
    "NoOfPreviousLoansBeforeLoan": "Earlier loans of the borrower",
    "PreviousRepaymentsBeforeLoan": "Repaid on earlier loans",
    "AmountOfPreviousLoansBeforeLoan": "Borrowed on earlier loans",
}

STATIC_LOAN_COLUMNS = [
    "LoanId", "LoanDate", "Age", "Gender", "LanguageCode", "Education", "MaritalStatus",
    "EmploymentStatus", "OccupationArea", "HomeOwnershipType", "Country", "NrOfDependants",
    "EmploymentDurationCurrentEmployer", "WorkExperience", "IncomeTotal", "LiabilitiesTotal",
    "RefinanceLiabilities", "DebtToIncome", "FreeCash", "NewCreditCustomer", "VerificationType",
    "Interest", "LoanDuration", "MonthlyPayment", "NoOfPreviousLoansBeforeLoan",
    "PreviousRepaymentsBeforeLoan", "AmountOfPreviousLoansBeforeLoan", "AppliedAmount", "Amount",
    "MaturityDate_Original", "MaturityDate_Last", "UseOfLoan", "ActiveScheduleFirstPaymentReached",
]

PERSONAL = [
    "Gender", "LanguageCode", "Education", "MaritalStatus", "EmploymentStatus", "OccupationArea",
    "HomeOwnershipType", "AgeGroup", "Country", "NrOfDependants", "EmploymentDurationCurrentEmployer",
    "WorkExperience",
]
FINANCE = list(FINANCE_FEATURES)
LOAN_GROUP = [
    "NewCreditCustomer", "VerificationType", "Interest", "LoanDuration", "MonthlyPayment",
    "NoOfPreviousLoansBeforeLoan", "PreviousRepaymentsBeforeLoan", "AmountOfPreviousLoansBeforeLoan",
    "AmountNotGranted", "Amount", "MaturityDateDelay", "UseOfLoan", "ActiveScheduleFirstPaymentReached",
    "label",
]


def age_group(age: str = "Age"):
    """Five-year age bins 0-5 ... 75-80 (80 included in the last); null stays null,
    an age outside 0..80 fails the job."""
    return bucket_label(bucket_index(age, 0, 80, 5), 5)


def labels(joined_rows: DataFrame) -> DataFrame:
    return gap_default_label(joined_rows, "LoanID", "Date", "LoanDate", 90, 365, 90)


def labelled_loans(loans: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Typed loan attributes of each labelled loan, with its label."""
    return loans.join(
        label_rows.withColumnRenamed("LoanID", "LoanId"), on="LoanId", how="inner"
    )


def _personal_columns():
    cols = []
    for name in PERSONAL:
        value = age_group() if name == "AgeGroup" else F.col(name)
        value = F.coalesce(value, F.lit(PERSONAL_FILLS[name]))
        cols.append(describe(value, name, "personal", PERSONAL_DESCRIPTIONS[name]))
    return cols


def _finance_columns():
    return [
        describe(F.coalesce(F.col(n).cast("double"), F.lit(0.0)), n, "finance", d)
        for n, d in FINANCE_FEATURES.items()
    ]


def _flag(name: str):
    return F.when(F.col(name), F.lit(1)).when(~F.col(name), F.lit(0))


def _loan_columns():
    cols = [describe(_flag("NewCreditCustomer").cast("double"), "NewCreditCustomer", "loans", "First loan with the marketplace")]
    cols += [
        describe(F.coalesce(F.col(n).cast("double"), F.lit(0.0)), n, "loans", d)
        for n, d in LOAN_DOUBLE_FEATURES.items()
    ]
    not_granted = F.col("AppliedAmount") - F.col("Amount")
    cols += [
        describe(F.coalesce(not_granted, F.lit(0.0)), "AmountNotGranted", "loans", "Amount applied for but not granted"),
        describe(F.coalesce(F.col("Amount").cast("double"), F.lit(0.0)), "Amount", "loans", "Amount granted"),
        describe(
            F.datediff("MaturityDate_Last", "MaturityDate_Original").cast("double"),
            "MaturityDateDelay",
            "loans",
            "Days the maturity moved from its original date",
        ),
        describe(F.coalesce(F.col("UseOfLoan"), F.lit(-1)), "UseOfLoan", "loans", "Use of loan code"),
        describe(
            _flag("ActiveScheduleFirstPaymentReached"),
            "ActiveScheduleFirstPaymentReached",
            "loans",
            "First scheduled payment date has passed",
        ),
        describe(F.col("label").cast("int"), "label", "loans", "1 if a payment gap of 90 days occurred within a year"),
    ]
    return cols


def static_groups(labelled: DataFrame, run_date: dt.date, groups: Sequence[str] = ("personal", "finance", "loans")) -> DataFrame:
    """Personal, finance and loan features of each labelled loan in one projection."""
    chosen = []
    if "personal" in groups:
        chosen += _personal_columns()
    if "finance" in groups:
        chosen += _finance_columns()
    if "loans" in groups:
        chosen += _loan_columns()
    return labelled.select("LoanId", F.lit(run_date).cast("date").alias("run_date"), *chosen)


def interest_windows(joined_rows: DataFrame, run_date: dt.date, windows: Sequence[str] = WINDOWS) -> DataFrame:
    """Per loan in the joined table, interest repaid in each trailing window."""
    sums = trailing(
        joined_rows, "LoanID", "Date", run_date, windows, value="InterestRepayment",
        agg="sum", name="interest_repayment_{agg_fun}_{time_window}",
    )
    return sums.select(
        F.col("LoanID").alias("LoanId"),
        F.lit(run_date).cast("date").alias("run_date"),
        *[
            describe(
                f"interest_repayment_sum_{window_name(w)}",
                f"interest_repayment_sum_{window_name(w)}",
                "personal",
                f"Sum of interest repayment in the last {window_name(w)}",
            )
            for w in windows
        ],
    )


def repayment_counts(joined_rows: DataFrame, run_date: dt.date, windows: Sequence[str] = WINDOWS) -> DataFrame:
    """Per loan in the joined table, number of repayments in each trailing window."""
    counts = trailing(
        joined_rows, "LoanID", "Date", run_date, windows, agg="count",
        name="number_of_repayments_in_last_{time_window}",
    )
    return counts.select(
        F.col("LoanID").alias("LoanId"),
        F.lit(run_date).cast("date").alias("run_date"),
        *[_count_feature(w) for w in windows],
    )


def _count_feature(w: str):
    name = f"number_of_repayments_in_last_{window_name(w)}"
    return describe(F.col(name).cast("bigint"), name, "test", f"Number of repayments in the last {window_name(w)}")


def anchored_repayment_counts(
    joined_rows: DataFrame,
    as_of: dt.date,
    anchor_column: str = "MaturityDate_Original",
    shift_days: int = MATURITY_SHIFT_DAYS,
    windows: Sequence[str] = WINDOWS,
    lo: int = -10,
    hi: int = 100,
) -> DataFrame:
    """Repayment counts in windows ending at each loan's own anchor date
    (``anchor_column`` less ``shift_days``), for loans whose anchor lies within
    ``lo < as_of - anchor < hi`` days. The anchor becomes the row's run date."""
    if anchor_column not in joined_rows.columns:
        raise ValueError(f"unknown anchor column {anchor_column!r}")
    # The band on the anchor, moved onto the bare date column so it reaches the scan.
    near = within_days(
        joined_rows,
        anchor_column,
        as_of + dt.timedelta(days=shift_days),
        lo,
        hi,
    )
    anchored = near.withColumn("run_date", F.date_sub(F.col(anchor_column), shift_days))
    counts = trailing(
        anchored, ["LoanID", "run_date"], "Date", F.col("run_date"), windows, agg="count",
        name="number_of_repayments_in_last_{time_window}",
    )
    return counts.select(
        F.col("LoanID").alias("LoanId"), "run_date", *[_count_feature(w) for w in windows]
    )


def merged_features(labelled: DataFrame, joined_rows: DataFrame, run_date: dt.date) -> DataFrame:
    """All loan feature groups for ``run_date``, one row per (LoanId, run_date)."""
    return merge_groups(LOANS, [static_groups(labelled, run_date), interest_windows(joined_rows, run_date)])


def training_set(spine: DataFrame, latest: DataFrame, features: Sequence[str], label: str = "label", spine_id: str = "LoanID") -> DataFrame:
    """Chosen latest features of each labelled row, as doubles with nulls as 0;
    the id is dropped."""
    looked_up = spine.join(
        latest.select(F.col("LoanId").alias("__fid"), *features), F.col(spine_id) == F.col("__fid"), "left"
    )
    return looked_up.select(
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features],
        F.col(label).cast("int").alias(label),
    )
