WITH issued AS (
  SELECT date_trunc('month', LoanDate)::DATE AS IssueMonth, coalesce(Amount, 0) AS Amount,
         CASE WHEN DefaultDate <= DATE '2021-12-31' THEN date_diff('month', LoanDate, DefaultDate) END AS default_age
  FROM loans WHERE LoanDate <= DATE '2021-12-31'
),
ages AS (
  SELECT IssueMonth, unnest(range(0, date_diff('month', IssueMonth, DATE '2021-12-31') + 1))::INT AS Age
  FROM (SELECT DISTINCT IssueMonth FROM issued)
)
SELECT a.IssueMonth, a.Age, count(*) AS Loans,
       count_if(coalesce(i.default_age <= a.Age, false)) AS DefaultedLoans,
       count_if(coalesce(i.default_age <= a.Age, false)) / count(*) AS DefaultedShare,
       sum(CASE WHEN i.default_age <= a.Age THEN Amount ELSE 0 END) / nullif(sum(Amount), 0) AS AmountShare
FROM ages a JOIN issued i ON a.IssueMonth = i.IssueMonth
GROUP BY a.IssueMonth, a.Age
