SELECT DISTINCT LoanID FROM (
  SELECT LoanID, Date - LoanDate AS age,
         coalesce(Date - lag(Date) OVER (PARTITION BY LoanID ORDER BY Date), 0) AS gap
  FROM joined)
WHERE age <= 365 AND age < 90 AND gap >= 90
