WITH years AS (SELECT DISTINCT year(LoanDate)::INT AS IssueYear FROM labelled),
trained AS (
  SELECT IssueYear, count(*) AS TrainingLoans FROM years JOIN labelled ON year(LoanDate) < IssueYear - 1
  GROUP BY 1 HAVING min(label) = 0 AND max(label) = 1
)
SELECT t.IssueYear, TrainingLoans, count(*) AS Loans, sum(label)::BIGINT AS Defaulted
FROM trained t JOIN labelled l ON year(l.LoanDate) = t.IssueYear
WHERE t.IssueYear <= 2020 AND NOT isnan(coalesce(ProbabilityOfDefault, 'nan'::DOUBLE))
GROUP BY 1, 2
