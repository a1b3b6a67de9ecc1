SELECT LoanId, ReportAsOfEOD, LoanNumber, ListedOnUTC, PartyId, NewCreditCustomer,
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
FROM loan_export
