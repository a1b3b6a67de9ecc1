WITH exports AS (
  SELECT DISTINCT *, try_strptime(ReportAsOfEOD, '%Y-%m-%d')::DATE AS day
  FROM repayment_export
  WHERE regexp_full_match(ReportAsOfEOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ReportAsOfEOD, '%Y-%m-%d') IS NOT NULL
),
month_ends AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH))::DATE) AS KnownOn
  FROM exports
),
known AS (
  SELECT KnownOn, e.*, max(day) OVER (PARTITION BY KnownOn, LoanID, Date) AS newest
  FROM month_ends JOIN exports e ON day <= KnownOn
  WHERE LoanID IS NOT NULL AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
)
SELECT KnownOn, date_trunc('month', Date::DATE)::DATE AS PaymentMonth, count(DISTINCT (LoanID, Date)) AS Payments,
       coalesce(sum(PrincipalRepayment), 0) AS PrincipalRepaid, coalesce(sum(InterestRepayment), 0) AS InterestRepaid,
       coalesce(sum(LateFeesRepayment), 0) AS LateFeesRepaid
FROM known WHERE day = newest
GROUP BY 1, 2
