SELECT LoanId, DATE '2021-12-31' AS run_date,
  coalesce(IncomeTotal::DOUBLE, 0) AS IncomeTotal, coalesce(LiabilitiesTotal::DOUBLE, 0) AS LiabilitiesTotal,
  coalesce(RefinanceLiabilities::DOUBLE, 0) AS RefinanceLiabilities, coalesce(DebtToIncome::DOUBLE, 0) AS DebtToIncome,
  coalesce(FreeCash::DOUBLE, 0) AS FreeCash
FROM labelled
