WITH open_loans AS (
  SELECT Rating, PrincipalBalance AS p, Interest / 1200 AS r,
         greatest(datediff('month', DATE '2022-02-01', coalesce(MaturityDate_Last, MaturityDate_Original)) + 1, 1) AS n
  FROM loans
  WHERE Status <> 'Repaid' AND DefaultDate IS NULL AND PrincipalBalance > 0 AND coalesce(MaturityDate_Last, MaturityDate_Original) IS NOT NULL
),
payments AS (
  SELECT *, unnest(range(0, n)) AS k, CASE WHEN r = 0 THEN p / n ELSE p * r / (1 - pow(1 + r, -n)) END AS payment FROM open_loans
),
parts AS (
  SELECT *, CASE WHEN r = 0 THEN 0 ELSE r * (p * pow(1 + r, k) - payment * (pow(1 + r, k) - 1) / r) END AS interest FROM payments
)
SELECT (DATE '2022-02-01' + to_months(k::INT))::DATE AS DueMonth, Rating, count(*) AS Loans,
       sum(payment - interest) AS PrincipalDue, sum(interest) AS InterestDue
FROM parts GROUP BY 1, 2
