SELECT LoanID AS LoanId, anchor AS run_date,
  count_if(Date > anchor - 30 AND Date <= anchor) AS number_of_repayments_in_last_30d,
  count_if(Date > anchor - 60 AND Date <= anchor) AS number_of_repayments_in_last_60d,
  count_if(Date > anchor - 90 AND Date <= anchor) AS number_of_repayments_in_last_90d
FROM (SELECT *, CAST(MaturityDate_Original - 1825 AS DATE) AS anchor FROM joined)
WHERE DATE '2019-06-30' - anchor > -10 AND DATE '2019-06-30' - anchor < 100
GROUP BY LoanID, anchor
