WITH lent AS (SELECT *, year(LoanDate) AS IssueYear FROM loans WHERE LoanDate IS NOT NULL AND Amount IS NOT NULL),
flows AS (
  SELECT Rating, IssueYear, greatest(r.Date - LoanDate, 0) AS days,
    coalesce(PrincipalRepayment, 0) + coalesce(InterestRepayment, 0) + coalesce(LateFeesRepayment, 0) AS paid, 0 AS loans, 0 AS amount
  FROM lent JOIN repayments r ON r.LoanID = lent.LoanId
  UNION ALL
  SELECT Rating, IssueYear, greatest(LoanReportAsOfEOD - LoanDate, 0), coalesce(PrincipalBalance, 0), 0, 0
  FROM lent WHERE Status = 'Current' AND LoanReportAsOfEOD IS NOT NULL
  UNION ALL
  SELECT Rating, IssueYear, 0, 0, 1, Amount FROM lent
)
SELECT Rating, IssueYear, days, sum(paid) AS paid, sum(loans)::INT AS loans, sum(amount) AS amount FROM flows GROUP BY 1, 2, 3
