SELECT LoanID AS LoanId, DATE '2021-12-31' AS run_date,
  count_if(Date > DATE '2021-12-31' - 30 AND Date <= DATE '2021-12-31') AS number_of_repayments_in_last_30d,
  count_if(Date > DATE '2021-12-31' - 60 AND Date <= DATE '2021-12-31') AS number_of_repayments_in_last_60d,
  count_if(Date > DATE '2021-12-31' - 90 AND Date <= DATE '2021-12-31') AS number_of_repayments_in_last_90d
FROM joined GROUP BY LoanID
