WITH cutoffs AS (
  SELECT b.LoanID, b.label, l.LoanDate, l.PartyId, l.LoanDate + 90 AS ObservationDay FROM labels b JOIN loans l ON b.LoanID = l.LoanId
),
known AS (
  SELECT v.*, try_strptime(v.ReportAsOfEOD, '%Y-%m-%d')::DATE AS exported, try_strptime(v.Date, '%Y-%m-%d')::DATE AS paid, c.ObservationDay
  FROM valid_repayments v JOIN cutoffs c ON v.LoanID = c.LoanID AND try_strptime(v.ReportAsOfEOD, '%Y-%m-%d')::DATE <= c.ObservationDay
),
newest AS (
  SELECT * FROM known WHERE paid <= ObservationDay QUALIFY exported = max(exported) OVER (PARTITION BY LoanID, paid)
),
paid AS (
  SELECT LoanID, count(DISTINCT paid) AS Payments, coalesce(sum(PrincipalRepayment), 0) AS PrincipalRepaid,
    coalesce(sum(InterestRepayment), 0) AS InterestRepaid, coalesce(sum(LateFeesRepayment), 0) AS LateFeesRepaid, max(paid) AS last
  FROM newest GROUP BY 1
)
SELECT c.LoanID, c.ObservationDay, coalesce(Payments, 0) AS Payments, coalesce(PrincipalRepaid, 0) AS PrincipalRepaid,
  coalesce(InterestRepaid, 0) AS InterestRepaid, coalesce(LateFeesRepaid, 0) AS LateFeesRepaid, c.ObservationDay - last AS DaysSincePayment,
  (SELECT count(*) FROM loans o WHERE o.PartyId = c.PartyId AND o.LoanDate < c.LoanDate) AS EarlierLoans,
  (SELECT count(*) FROM loans o WHERE o.PartyId = c.PartyId AND o.LoanId <> c.LoanID AND o.DefaultDate <= c.ObservationDay) AS OtherLoansDefaulted,
  c.label
FROM cutoffs c LEFT JOIN paid p ON c.LoanID = p.LoanID
