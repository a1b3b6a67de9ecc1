SELECT DISTINCT LoanID FROM (
  SELECT LoanID, coalesce(Date - lag(Date) OVER (PARTITION BY LoanID ORDER BY Date), 0) AS gap FROM joined)
WHERE gap >= 90
