WITH typed_records AS (
  SELECT DISTINCT LoanId, try_strptime(ReportAsOfEOD, '%Y-%m-%d')::DATE AS ValidFrom,
    CASE WHEN regexp_full_match(ListedOnUTC, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ListedOnUTC, '%Y-%m-%d %H:%M:%S') END AS ListedOnUTC,
    CASE WHEN regexp_full_match(COLUMNS('Date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(COLUMNS('Date'), '%Y-%m-%d')::DATE END,
    COLUMNS(lambda c: NOT regexp_matches(c, 'Date|ListedOnUTC|ReportAsOfEOD|^LoanId$'))
  FROM loan_export
  WHERE regexp_full_match(ReportAsOfEOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ReportAsOfEOD, '%Y-%m-%d') IS NOT NULL
),
compared AS (SELECT *, row(*COLUMNS(* EXCLUDE (ValidFrom))) AS content FROM typed_records),
opened AS (
  SELECT * FROM compared
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY LoanId ORDER BY ValidFrom)
)
SELECT LoanId, ValidFrom, lead(ValidFrom) OVER (PARTITION BY LoanId ORDER BY ValidFrom) AS ValidTo,
  LoanNumber, ListedOnUTC, PartyId, NewCreditCustomer, LoanApplicationStartedDate, LoanDate, FirstPaymentDate,
  MaturityDate_Original, MaturityDate_Last, DateOfBirth, VerificationType, LanguageCode, Age, Gender, Country, County, City,
  AppliedAmount, Amount, Interest, LoanDuration, MonthlyPayment, UseOfLoan, Education, MaritalStatus, NrOfDependants,
  EmploymentStatus, EmploymentDurationCurrentEmployer, EmploymentPosition, WorkExperience, OccupationArea, HomeOwnershipType,
  IncomeTotal, LiabilitiesTotal, RefinanceLiabilities, DebtToIncome, FreeCash, Rating, Status, ActiveScheduleFirstPaymentReached,
  DefaultDate, NoOfPreviousLoansBeforeLoan, PreviousRepaymentsBeforeLoan, AmountOfPreviousLoansBeforeLoan, ProbabilityOfDefault,
  PrincipalBalance
FROM opened
