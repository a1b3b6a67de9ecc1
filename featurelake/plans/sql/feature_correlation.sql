WITH runs AS (SELECT DATE '2021-12-31' AS run_date),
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
SELECT 'LanguageCode' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(LanguageCode AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(LanguageCode AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Interest' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(Interest AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(Interest AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LoanDuration' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(LoanDuration AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(LoanDuration AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'MonthlyPayment' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(MonthlyPayment AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(MonthlyPayment AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'IncomeTotal' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(IncomeTotal AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(IncomeTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LiabilitiesTotal' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(LiabilitiesTotal AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(LiabilitiesTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'RefinanceLiabilities' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(RefinanceLiabilities AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(RefinanceLiabilities AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'NoOfPreviousLoansBeforeLoan' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'VerificationType' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(VerificationType AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(VerificationType AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(VerificationType AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(VerificationType AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'LanguageCode' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(LanguageCode AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LanguageCode AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'LanguageCode' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(LanguageCode AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LanguageCode AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Interest' AS feature_a, 'LanguageCode' AS feature_b, CASE WHEN count(CAST(Interest AS DOUBLE) * CAST(LanguageCode AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LanguageCode AS DOUBLE), CAST(Interest AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LanguageCode' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(LanguageCode AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(LanguageCode AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LanguageCode' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(LanguageCode AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(LanguageCode AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'IncomeTotal' AS feature_a, 'LanguageCode' AS feature_b, CASE WHEN count(CAST(IncomeTotal AS DOUBLE) * CAST(LanguageCode AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LanguageCode AS DOUBLE), CAST(IncomeTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LanguageCode' AS feature_a, 'LiabilitiesTotal' AS feature_b, CASE WHEN count(CAST(LanguageCode AS DOUBLE) * CAST(LiabilitiesTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LiabilitiesTotal AS DOUBLE), CAST(LanguageCode AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LanguageCode' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(LanguageCode AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(LanguageCode AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'LanguageCode' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(LanguageCode AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LanguageCode AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'LanguageCode' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(LanguageCode AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LanguageCode AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LanguageCode' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(LanguageCode AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(LanguageCode AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'LanguageCode' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(LanguageCode AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LanguageCode AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(LanguageCode AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LanguageCode AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'Gender' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(Gender AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Gender AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'Interest' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(Interest AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Interest AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'IncomeTotal' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(IncomeTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(IncomeTotal AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'LiabilitiesTotal' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(LiabilitiesTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LiabilitiesTotal AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'Gender' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(Gender AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Gender AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'Gender' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(Gender AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Gender AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Gender' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(Gender AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(Gender AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'Gender' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(Gender AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Gender AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(Gender AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Gender AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'Interest' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(Interest AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Interest AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'IncomeTotal' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(IncomeTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(IncomeTotal AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'LiabilitiesTotal' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(LiabilitiesTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LiabilitiesTotal AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'DebtToIncome' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(DebtToIncome AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(DebtToIncome AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'FreeCash' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(FreeCash AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(FreeCash AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Amount' AS feature_a, 'AmountNotGranted' AS feature_b, CASE WHEN count(CAST(Amount AS DOUBLE) * CAST(AmountNotGranted AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(Amount AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Amount AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(AmountNotGranted AS DOUBLE), CAST(Amount AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Interest' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(Interest AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(Interest AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Interest' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(Interest AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(Interest AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'IncomeTotal' AS feature_a, 'Interest' AS feature_b, CASE WHEN count(CAST(IncomeTotal AS DOUBLE) * CAST(Interest AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Interest AS DOUBLE), CAST(IncomeTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Interest' AS feature_a, 'LiabilitiesTotal' AS feature_b, CASE WHEN count(CAST(Interest AS DOUBLE) * CAST(LiabilitiesTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LiabilitiesTotal AS DOUBLE), CAST(Interest AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Interest' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(Interest AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(Interest AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'Interest' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(Interest AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Interest AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'Interest' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(Interest AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Interest AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'Interest' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(Interest AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(Interest AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'Interest' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(Interest AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(Interest AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(Interest AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(Interest AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LoanDuration' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(LoanDuration AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(LoanDuration AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'IncomeTotal' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(IncomeTotal AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(IncomeTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LiabilitiesTotal' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(LiabilitiesTotal AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(LiabilitiesTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LoanDuration' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(LoanDuration AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(LoanDuration AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LoanDuration' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(LoanDuration AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(LoanDuration AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'LoanDuration' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(LoanDuration AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LoanDuration AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(LoanDuration AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LoanDuration AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'IncomeTotal' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(IncomeTotal AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(IncomeTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LiabilitiesTotal' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(LiabilitiesTotal AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(LiabilitiesTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'MonthlyPayment' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(MonthlyPayment AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(MonthlyPayment AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'MonthlyPayment' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(MonthlyPayment AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(MonthlyPayment AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'MonthlyPayment' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(MonthlyPayment AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(MonthlyPayment AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(MonthlyPayment AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(MonthlyPayment AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'IncomeTotal' AS feature_a, 'LiabilitiesTotal' AS feature_b, CASE WHEN count(CAST(IncomeTotal AS DOUBLE) * CAST(LiabilitiesTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LiabilitiesTotal AS DOUBLE), CAST(IncomeTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'IncomeTotal' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(IncomeTotal AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(IncomeTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'IncomeTotal' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(IncomeTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(IncomeTotal AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'IncomeTotal' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(IncomeTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(IncomeTotal AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'IncomeTotal' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(IncomeTotal AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(IncomeTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'IncomeTotal' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(IncomeTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(IncomeTotal AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(IncomeTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(IncomeTotal AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LiabilitiesTotal' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(LiabilitiesTotal AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(LiabilitiesTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'LiabilitiesTotal' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(LiabilitiesTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LiabilitiesTotal AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'LiabilitiesTotal' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(LiabilitiesTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LiabilitiesTotal AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'LiabilitiesTotal' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(LiabilitiesTotal AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(LiabilitiesTotal AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'LiabilitiesTotal' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(LiabilitiesTotal AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(LiabilitiesTotal AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(LiabilitiesTotal AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(LiabilitiesTotal AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'NoOfPreviousLoansBeforeLoan' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'RefinanceLiabilities' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(RefinanceLiabilities AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(RefinanceLiabilities AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(RefinanceLiabilities AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(RefinanceLiabilities AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'FreeCash' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(FreeCash AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(FreeCash AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'DebtToIncome' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(DebtToIncome AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(DebtToIncome AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'DebtToIncome' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(DebtToIncome AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(DebtToIncome AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(DebtToIncome AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(DebtToIncome AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'FreeCash' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(FreeCash AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(FreeCash AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'FreeCash' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(FreeCash AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(FreeCash AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(FreeCash AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(FreeCash AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
UNION ALL
SELECT 'AmountNotGranted' AS feature_a, 'NoOfPreviousLoansBeforeLoan' AS feature_b, CASE WHEN count(CAST(AmountNotGranted AS DOUBLE) * CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE)) < 2 OR var_pop(CASE WHEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) IS NOT NULL THEN CAST(AmountNotGranted AS DOUBLE) END) = 0 OR var_pop(CASE WHEN CAST(AmountNotGranted AS DOUBLE) IS NOT NULL THEN CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) END) = 0 THEN NULL ELSE abs(corr(CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE), CAST(AmountNotGranted AS DOUBLE))) END AS abs_corr FROM merged
