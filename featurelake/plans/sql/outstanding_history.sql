WITH records AS (
  SELECT DISTINCT LoanId, try_strptime(ReportAsOfEOD, '%Y-%m-%d')::DATE AS day, Rating, PrincipalBalance
  FROM loan_export
  WHERE regexp_full_match(ReportAsOfEOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ReportAsOfEOD, '%Y-%m-%d') IS NOT NULL
),
known AS (
  SELECT d.day AS ExportDay, r.Rating, r.PrincipalBalance,
         row_number() OVER (PARTITION BY d.day, r.LoanId ORDER BY r.day DESC) AS age
  FROM (SELECT DISTINCT day FROM records) d JOIN records r ON r.day <= d.day
)
SELECT ExportDay, Rating, count(*) AS Loans, sum(PrincipalBalance) AS PrincipalOutstanding
FROM known WHERE age = 1 GROUP BY ExportDay, Rating
