SELECT PartyId, count(DISTINCT LoanID) AS Loans, sum(InterestRepayment) AS TotalInterestRepayment,
       sum(LateFeesRepayment) AS TotalLateFeesRepayment
FROM joined GROUP BY PartyId
