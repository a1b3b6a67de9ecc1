"""Schemas and table contracts of the loan marketplace data."""

from __future__ import annotations

from pyspark.sql import types as T

from featurelake.sources.tables import TableContract

# Raw loan export columns in delivered order, with their delivered types.
RAW_LOAN_COLUMNS = """
LoanId string, ReportAsOfEOD string, LoanNumber bigint, ListedOnUTC string, PartyId string,
NewCreditCustomer boolean, LoanApplicationStartedDate string, LoanDate string, FirstPaymentDate string,
MaturityDate_Original string, MaturityDate_Last string, DateOfBirth string, VerificationType int,
LanguageCode int, Age int, Gender int, Country string, County string, City string, AppliedAmount double,
Amount double, Interest double, LoanDuration int, MonthlyPayment double, UseOfLoan int, Education int,
MaritalStatus int, NrOfDependants string, EmploymentStatus int, EmploymentDurationCurrentEmployer string,
EmploymentPosition string, WorkExperience string, OccupationArea int, HomeOwnershipType int,
IncomeTotal double, LiabilitiesTotal double, RefinanceLiabilities int, DebtToIncome double, FreeCash double,
Rating string, Status string, ActiveScheduleFirstPaymentReached boolean, DefaultDate string,
NoOfPreviousLoansBeforeLoan int, PreviousRepaymentsBeforeLoan double, AmountOfPreviousLoansBeforeLoan double,
ProbabilityOfDefault double, PrincipalBalance double
"""

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def parse_columns(spec: str) -> T.StructType:
    """``'a string, b int'`` to a StructType of nullable fields."""
    fields = []
    for item in spec.replace("\n", " ").split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


RAW_LOAN_SCHEMA = parse_columns(RAW_LOAN_COLUMNS)

# Date columns of the typed loans: every name containing "Date" but not "Till".
LOAN_DATE_COLUMNS = [
    f.name for f in RAW_LOAN_SCHEMA.fields if "Date" in f.name and "Till" not in f.name
]


def _typed_loan_schema() -> T.StructType:
    fields = []
    for f in RAW_LOAN_SCHEMA.fields:
        if f.name == "ReportAsOfEOD":
            fields.append(T.StructField("LoanReportAsOfEOD", T.DateType()))
        elif f.name == "ListedOnUTC":
            fields.append(T.StructField(f.name, T.TimestampType()))
        elif f.name in LOAN_DATE_COLUMNS:
            fields.append(T.StructField(f.name, T.DateType()))
        else:
            fields.append(T.StructField(f.name, f.dataType))
    return T.StructType(fields)


TYPED_LOAN_SCHEMA = _typed_loan_schema()

RAW_REPAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("ReportAsOfEOD", T.StringType()),
        T.StructField("LoanID", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("PrincipalRepayment", T.DoubleType()),
        T.StructField("InterestRepayment", T.DoubleType()),
        T.StructField("LateFeesRepayment", T.DoubleType()),
    ]
)

TYPED_REPAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("ReportAsOfEOD", T.DateType()),
        T.StructField("LoanID", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("PrincipalRepayment", T.DoubleType()),
        T.StructField("InterestRepayment", T.DoubleType()),
        T.StructField("LateFeesRepayment", T.DoubleType()),
    ]
)

LOANS_CONTRACT = TableContract(TYPED_LOAN_SCHEMA, primary_key=("LoanId",))
REPAYMENTS_CONTRACT = TableContract(TYPED_REPAYMENT_SCHEMA, primary_key=("LoanID", "Date"))

# The stored typed repayments carry the payment month (yyyymm) as a partition
# column. A (LoanID, Date) key always lands in the same month, so an upsert
# rewrites only the months its batch touches: mostly the latest, plus the
# months of late and restated payments.
PAYMENT_MONTH = "PaymentMonth"
STORED_REPAYMENTS_CONTRACT = TableContract(
    T.StructType(list(TYPED_REPAYMENT_SCHEMA.fields) + [T.StructField(PAYMENT_MONTH, T.IntegerType())]),
    primary_key=("LoanID", "Date"),
    partition_by=(PAYMENT_MONTH,),
    partitions_follow_key=True,
)

# The joined table: repayment fields, then the loan fields less the loan's key.
JOINED_CONTRACT = TableContract(
    T.StructType(
        [TYPED_REPAYMENT_SCHEMA["LoanID"]]
        + [f for f in TYPED_REPAYMENT_SCHEMA.fields if f.name != "LoanID"]
        + [f for f in TYPED_LOAN_SCHEMA.fields if f.name != "LoanId"]
    ),
    primary_key=("LoanID", "Date"),
)

# Stored by payment month like the typed repayments, so that new and restated payments touch few partitions.
STORED_JOINED_CONTRACT = TableContract(
    T.StructType([*JOINED_CONTRACT.schema.fields, T.StructField(PAYMENT_MONTH, T.IntegerType())]),
    primary_key=("LoanID", "Date"),
    partition_by=(PAYMENT_MONTH,),
    partitions_follow_key=True,
)

DEFAULTS_CONTRACT = TableContract(
    T.StructType(
        [
            T.StructField("LoanID", T.StringType()),
            T.StructField("Rating", T.StringType()),
            T.StructField("Country", T.StringType()),
            T.StructField("Defaulted", T.BooleanType(), nullable=False),
            T.StructField("Year", T.IntegerType()),
            T.StructField("Month", T.IntegerType()),
        ]
    ),
    primary_key=("LoanID",),
    partition_by=("Month",),
)

TOP_USERS_CONTRACT = TableContract(
    T.StructType(
        [
            T.StructField("PartyId", T.StringType()),
            T.StructField("Loans", T.LongType(), nullable=False),
            T.StructField("TotalInterestRepayment", T.DoubleType()),
            T.StructField("TotalLateFeesRepayment", T.DoubleType()),
        ]
    ),
    primary_key=("PartyId",),
)

MONITORING_CONTRACT = TableContract(
    T.StructType(
        [
            T.StructField("Date", T.DateType()),
            T.StructField("Entity_name", T.StringType()),
            T.StructField("Threshold", T.DoubleType()),
            T.StructField("Is_Drift", T.BooleanType()),
        ]
    ),
    primary_key=("Date", "Entity_name"),
)
