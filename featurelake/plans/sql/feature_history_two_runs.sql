WITH runs AS (SELECT DATE '2021-12-30' AS run_date UNION ALL SELECT DATE '2021-12-31' AS run_date),
win AS (
  SELECT LoanID AS LoanId, run_date,
    sum(CASE WHEN Date > run_date - 30 AND Date <= run_date THEN InterestRepayment END) AS interest_repayment_sum_30d,
    sum(CASE WHEN Date > run_date - 60 AND Date <= run_date THEN InterestRepayment END) AS interest_repayment_sum_60d,
    sum(CASE WHEN Date > run_date - 90 AND Date <= run_date THEN InterestRepayment END) AS interest_repayment_sum_90d
  FROM joined, runs GROUP BY LoanID, run_date
),
stat AS (
  SELECT LoanId, run_date,
    coalesce(Gender, 0) AS Gender, coalesce(LanguageCode, 0) AS LanguageCode,
    coalesce(Education, -1) AS Education, coalesce(MaritalStatus, -1) AS MaritalStatus,
    coalesce(EmploymentStatus, -1) AS EmploymentStatus, coalesce(OccupationArea, -1) AS OccupationArea,
    coalesce(HomeOwnershipType, -1) AS HomeOwnershipType,
    CASE WHEN Age IS NULL THEN 'X' ELSE CAST(least(floor(Age / 5), 15) * 5 AS INT)::VARCHAR || '-' || CAST(least(floor(Age / 5), 15) * 5 + 5 AS INT)::VARCHAR END AS AgeGroup,
    coalesce(Country, 'X') AS Country, coalesce(NrOfDependants, '-1') AS NrOfDependants,
    coalesce(EmploymentDurationCurrentEmployer, 'X') AS EmploymentDurationCurrentEmployer,
    coalesce(WorkExperience, 'X') AS WorkExperience,
    coalesce(IncomeTotal::DOUBLE, 0) AS IncomeTotal, coalesce(LiabilitiesTotal::DOUBLE, 0) AS LiabilitiesTotal,
    coalesce(RefinanceLiabilities::DOUBLE, 0) AS RefinanceLiabilities, coalesce(DebtToIncome::DOUBLE, 0) AS DebtToIncome,
    coalesce(FreeCash::DOUBLE, 0) AS FreeCash,
    CAST(CASE WHEN NewCreditCustomer THEN 1 WHEN NOT NewCreditCustomer THEN 0 END AS DOUBLE) AS NewCreditCustomer,
    coalesce(VerificationType::DOUBLE, 0) AS VerificationType, coalesce(Interest::DOUBLE, 0) AS Interest,
    coalesce(LoanDuration::DOUBLE, 0) AS LoanDuration, coalesce(MonthlyPayment::DOUBLE, 0) AS MonthlyPayment,
    coalesce(NoOfPreviousLoansBeforeLoan::DOUBLE, 0) AS NoOfPreviousLoansBeforeLoan,
    coalesce(PreviousRepaymentsBeforeLoan::DOUBLE, 0) AS PreviousRepaymentsBeforeLoan,
    coalesce(AmountOfPreviousLoansBeforeLoan::DOUBLE, 0) AS AmountOfPreviousLoansBeforeLoan,
    coalesce(AppliedAmount - Amount, 0) AS AmountNotGranted, coalesce(Amount::DOUBLE, 0) AS Amount,
    CAST(MaturityDate_Last - MaturityDate_Original AS DOUBLE) AS MaturityDateDelay,
    coalesce(UseOfLoan, -1) AS UseOfLoan,
    CASE WHEN ActiveScheduleFirstPaymentReached THEN 1 WHEN NOT ActiveScheduleFirstPaymentReached THEN 0 END AS ActiveScheduleFirstPaymentReached,
    label
  FROM labelled, runs
),
merged AS (
  SELECT coalesce(s.LoanId, w.LoanId) AS LoanId, coalesce(s.run_date, w.run_date) AS run_date,
    s.* EXCLUDE (LoanId, run_date),
    w.interest_repayment_sum_30d, w.interest_repayment_sum_60d, w.interest_repayment_sum_90d
  FROM stat s FULL JOIN win w ON s.LoanId = w.LoanId AND s.run_date = w.run_date
)
SELECT * FROM merged
