WITH spans AS (
  SELECT LoanID, min(MonthlyPayment) AS scheduled,
         date_trunc('month', min(Date))::TIMESTAMP AS first_month,
         CASE WHEN min(Status) = 'Repaid' THEN date_trunc('month', max(Date))
              ELSE greatest(date_trunc('month', max(Date)), DATE '2021-12-01') END::TIMESTAMP AS last_month
  FROM joined GROUP BY LoanID
),
months AS (
  SELECT LoanID, scheduled, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month FROM spans
),
payments AS (
  SELECT LoanID, date_trunc('month', Date)::DATE AS month,
         sum(coalesce(PrincipalRepayment, 0) + coalesce(InterestRepayment, 0)) AS paid
  FROM joined GROUP BY 1, 2
)
SELECT m.LoanID, m.month, coalesce(p.paid, 0)::DOUBLE AS paid, m.scheduled,
       CASE WHEN m.scheduled > 0 THEN coalesce(p.paid, 0) / m.scheduled END AS paid_share
FROM months m LEFT JOIN payments p ON p.LoanID = m.LoanID AND p.month = m.month
