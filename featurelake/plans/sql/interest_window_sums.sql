SELECT LoanID AS LoanId, DATE '2021-12-31' AS run_date,
  sum(CASE WHEN Date > DATE '2021-12-31' - 30 AND Date <= DATE '2021-12-31' THEN InterestRepayment END) AS interest_repayment_sum_30d,
  sum(CASE WHEN Date > DATE '2021-12-31' - 60 AND Date <= DATE '2021-12-31' THEN InterestRepayment END) AS interest_repayment_sum_60d,
  sum(CASE WHEN Date > DATE '2021-12-31' - 90 AND Date <= DATE '2021-12-31' THEN InterestRepayment END) AS interest_repayment_sum_90d
FROM joined GROUP BY LoanID
