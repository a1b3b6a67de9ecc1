WITH defaulted AS (
  SELECT l.LoanId, Country, DefaultDate, year(DefaultDate)::INT AS DefaultYear,
         greatest(coalesce(Amount, 0) - coalesce((
           SELECT sum(PrincipalRepayment) FROM repayments r WHERE r.LoanID = l.LoanId AND r.Date <= l.DefaultDate), 0), 0) AS debt
  FROM loans l WHERE DefaultDate <= DATE '2021-12-31'
),
groups AS (
  SELECT Country, DefaultYear, count(*) AS Loans, sum(debt) AS Debt FROM defaulted GROUP BY ALL
),
recoveries AS (
  SELECT Country, DefaultYear, datediff('month', DefaultDate, Date) AS age,
         coalesce(PrincipalRepayment, 0) + coalesce(InterestRepayment, 0) + coalesce(LateFeesRepayment, 0) AS paid
  FROM defaulted d JOIN repayments r ON r.LoanID = d.LoanId AND r.Date > d.DefaultDate
),
ages AS (
  SELECT *, unnest(range(0, (2021 - DefaultYear) * 12 + 1))::INT AS Age FROM groups
)
SELECT a.Country, a.DefaultYear, a.Age, any_value(Loans) AS Loans, any_value(Debt) AS Debt, coalesce(sum(paid), 0) AS Recovered,
       CASE WHEN round(any_value(Debt), 6) > 0 THEN round(coalesce(sum(paid), 0), 6) / round(any_value(Debt), 6) END AS RecoveredShare
FROM ages a LEFT JOIN recoveries r
  ON a.Country IS NOT DISTINCT FROM r.Country AND a.DefaultYear = r.DefaultYear AND r.age <= a.Age
GROUP BY a.Country, a.DefaultYear, a.Age
