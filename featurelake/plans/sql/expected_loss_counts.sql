WITH rated AS (
  SELECT Rating,
    CASE WHEN Status IS DISTINCT FROM 'Repaid' AND DefaultDate IS NULL AND PrincipalBalance > 0 THEN PrincipalBalance END AS balance,
    CASE WHEN year(LoanDate) = 2020 THEN label END AS past
  FROM loans l LEFT JOIN labels b ON l.LoanId = b.LoanID
)
SELECT Rating, count(balance) AS OpenLoans, coalesce(sum(balance), 0)::DOUBLE AS PrincipalOutstanding,
  count(past) AS PastLoans, coalesce(sum(past), 0)::BIGINT AS PastDefaults
FROM rated WHERE balance IS NOT NULL OR past IS NOT NULL GROUP BY 1
