SELECT LoanID, Date,
       coalesce(CAST(Date - lag(Date) OVER (PARTITION BY LoanID ORDER BY Date) AS INT), 0) AS gap_days,
       CAST(Date - LoanDate AS INT) AS days_from_start
FROM joined
