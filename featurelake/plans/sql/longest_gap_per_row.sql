SELECT LoanID, Date, gap AS gap_days, max(gap) OVER (PARTITION BY LoanID) AS longest_gap_days FROM (
  SELECT LoanID, Date, CAST(coalesce(Date - lag(Date) OVER (PARTITION BY LoanID ORDER BY Date), 0) AS INT) AS gap FROM joined)
