SELECT PartyId, count(DISTINCT LoanID)::BIGINT AS Loans, sum(InterestRepayment) AS TotalInterestRepayment,
       sum(LateFeesRepayment) AS TotalLateFeesRepayment
FROM joined GROUP BY PartyId
ORDER BY TotalInterestRepayment DESC NULLS LAST, PartyId ASC NULLS FIRST LIMIT 10
