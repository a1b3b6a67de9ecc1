-- Shared definitions: strictly parsed dates, each loan's latest record, typed
-- repayments (latest export per loan and day, exact repeats once) and the join.
typed_loans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY LoanId ORDER BY ReportAsOfEOD DESC) AS rn
    FROM loan_export l) WHERE rn = 1
),
loans AS (
  SELECT LoanId,
    CASE WHEN regexp_full_match(ReportAsOfEOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ReportAsOfEOD, '%Y-%m-%d')::DATE END AS LoanReportAsOfEOD,
    LoanNumber,
    CASE WHEN regexp_full_match(ListedOnUTC, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ListedOnUTC, '%Y-%m-%d %H:%M:%S') END AS ListedOnUTC,
    PartyId, NewCreditCustomer,
    CASE WHEN regexp_full_match(LoanApplicationStartedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(LoanApplicationStartedDate, '%Y-%m-%d')::DATE END AS LoanApplicationStartedDate,
    CASE WHEN regexp_full_match(LoanDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(LoanDate, '%Y-%m-%d')::DATE END AS LoanDate,
    CASE WHEN regexp_full_match(FirstPaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FirstPaymentDate, '%Y-%m-%d')::DATE END AS FirstPaymentDate,
    CASE WHEN regexp_full_match(MaturityDate_Original, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(MaturityDate_Original, '%Y-%m-%d')::DATE END AS MaturityDate_Original,
    CASE WHEN regexp_full_match(MaturityDate_Last, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(MaturityDate_Last, '%Y-%m-%d')::DATE END AS MaturityDate_Last,
    CASE WHEN regexp_full_match(DateOfBirth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DateOfBirth, '%Y-%m-%d')::DATE END AS DateOfBirth,
    VerificationType, LanguageCode, Age, Gender, Country, County, City, AppliedAmount, Amount, Interest,
    LoanDuration, MonthlyPayment, UseOfLoan, Education, MaritalStatus, NrOfDependants, EmploymentStatus,
    EmploymentDurationCurrentEmployer, EmploymentPosition, WorkExperience, OccupationArea, HomeOwnershipType,
    IncomeTotal, LiabilitiesTotal, RefinanceLiabilities, DebtToIncome, FreeCash, Rating, Status,
    ActiveScheduleFirstPaymentReached,
    CASE WHEN regexp_full_match(DefaultDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DefaultDate, '%Y-%m-%d')::DATE END AS DefaultDate,
    NoOfPreviousLoansBeforeLoan, PreviousRepaymentsBeforeLoan, AmountOfPreviousLoansBeforeLoan,
    ProbabilityOfDefault, PrincipalBalance
  FROM typed_loans
),
valid_repayments AS (
  SELECT DISTINCT * FROM repayment_export
  WHERE LoanID IS NOT NULL
    AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
),
latest_export AS (
  SELECT LoanID, Date, max(ReportAsOfEOD) AS ReportAsOfEOD FROM valid_repayments GROUP BY 1, 2
),
repayments AS (
  SELECT
    CASE WHEN regexp_full_match(v.ReportAsOfEOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v.ReportAsOfEOD, '%Y-%m-%d')::DATE END AS ReportAsOfEOD,
    v.LoanID, try_strptime(v.Date, '%Y-%m-%d')::DATE AS Date,
    sum(PrincipalRepayment) AS PrincipalRepayment, sum(InterestRepayment) AS InterestRepayment,
    sum(LateFeesRepayment) AS LateFeesRepayment
  FROM valid_repayments v JOIN latest_export e
    ON v.LoanID = e.LoanID AND v.Date = e.Date AND v.ReportAsOfEOD = e.ReportAsOfEOD
  GROUP BY v.ReportAsOfEOD, v.LoanID, v.Date
),
joined AS (
  SELECT r.LoanID, r.ReportAsOfEOD, r.Date, r.PrincipalRepayment, r.InterestRepayment, r.LateFeesRepayment,
         l.* EXCLUDE (LoanId)
  FROM repayments r JOIN loans l ON r.LoanID = l.LoanId
),
labels AS (
  SELECT LoanID, max(CASE WHEN gap >= 90 THEN 1 ELSE 0 END)::INT AS label
  FROM (
    SELECT LoanID, Date - LoanDate AS age,
           coalesce(Date - lag(Date) OVER (PARTITION BY LoanID ORDER BY Date), 0) AS gap
    FROM joined)
  WHERE age <= 365
  GROUP BY LoanID
  HAVING NOT bool_or(gap >= 90 AND age < 90) AND bool_or(age <= 90)
),
labelled AS (
  SELECT l.*, b.label FROM loans l JOIN labels b ON l.LoanId = b.LoanID
)
