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
),
vals AS (
  SELECT 'VerificationType' AS feature, run_date, CAST(VerificationType AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'LanguageCode' AS feature, run_date, CAST(LanguageCode AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'Gender' AS feature, run_date, CAST(Gender AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'Amount' AS feature, run_date, CAST(Amount AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'Interest' AS feature, run_date, CAST(Interest AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'LoanDuration' AS feature, run_date, CAST(LoanDuration AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'MonthlyPayment' AS feature, run_date, CAST(MonthlyPayment AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'IncomeTotal' AS feature, run_date, CAST(IncomeTotal AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'LiabilitiesTotal' AS feature, run_date, CAST(LiabilitiesTotal AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'RefinanceLiabilities' AS feature, run_date, CAST(RefinanceLiabilities AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'DebtToIncome' AS feature, run_date, CAST(DebtToIncome AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'FreeCash' AS feature, run_date, CAST(FreeCash AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'NoOfPreviousLoansBeforeLoan' AS feature, run_date, CAST(NoOfPreviousLoansBeforeLoan AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'AmountNotGranted' AS feature, run_date, CAST(AmountNotGranted AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'interest_repayment_sum_30d' AS feature, run_date, CAST(interest_repayment_sum_30d AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'interest_repayment_sum_60d' AS feature, run_date, CAST(interest_repayment_sum_60d AS DOUBLE) AS v FROM merged
  UNION ALL
  SELECT 'interest_repayment_sum_90d' AS feature, run_date, CAST(interest_repayment_sum_90d AS DOUBLE) AS v FROM merged
),
clean AS (SELECT * FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
sizes AS (
  SELECT feature, count_if(run_date = DATE '2021-12-30') AS n, count_if(run_date = DATE '2021-12-31') AS m FROM clean GROUP BY 1
),
per_value AS (
  SELECT feature, v, count_if(run_date = DATE '2021-12-30') AS a, count_if(run_date = DATE '2021-12-31') AS b FROM clean GROUP BY 1, 2
),
cdf AS (
  SELECT p.feature, abs(sum(a) OVER w / s.n - sum(b) OVER w / s.m) AS gap
  FROM per_value p JOIN sizes s USING (feature)
  WINDOW w AS (PARTITION BY p.feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ks_stat AS (
  SELECT s.feature, s.n, s.m, max(c.gap) AS d FROM sizes s JOIN cdf c USING (feature) GROUP BY 1, 2, 3
),
px AS (SELECT feature, n, m, d, d * sqrt(n * m / (n + m)) AS x FROM ks_stat),
tests AS (SELECT feature, n AS n_previous, m AS n_current, d AS statistic,
  CASE WHEN x < 0.2 THEN 1.0 ELSE least(greatest(2 * (
    SELECT sum(power(-1, k - 1) * exp(-2 * k * k * x * x)) FROM range(1, 101) t(k)), 0), 1) END AS p_value
FROM px
),
verdict AS (SELECT 0.05 / count(*) AS Threshold, min(p_value) < 0.05 / count(*) AS Is_Drift FROM tests)
SELECT Date, Entity_name, Threshold, Is_Drift FROM monitoring_log
WHERE NOT (Date = DATE '2021-12-31' AND Entity_name = 'loans')
UNION ALL
SELECT DATE '2021-12-31', 'loans', Threshold, Is_Drift FROM verdict
