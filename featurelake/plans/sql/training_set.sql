SELECT coalesce(VerificationType::DOUBLE, 0) AS VerificationType, coalesce(LanguageCode, 0)::DOUBLE AS LanguageCode,
  coalesce(Gender, 0)::DOUBLE AS Gender, coalesce(Amount::DOUBLE, 0) AS Amount, coalesce(Interest::DOUBLE, 0) AS Interest,
  coalesce(LoanDuration::DOUBLE, 0) AS LoanDuration, coalesce(MonthlyPayment::DOUBLE, 0) AS MonthlyPayment,
  coalesce(IncomeTotal::DOUBLE, 0) AS IncomeTotal, coalesce(LiabilitiesTotal::DOUBLE, 0) AS LiabilitiesTotal,
  coalesce(RefinanceLiabilities::DOUBLE, 0) AS RefinanceLiabilities, coalesce(DebtToIncome::DOUBLE, 0) AS DebtToIncome,
  coalesce(FreeCash::DOUBLE, 0) AS FreeCash, coalesce(NoOfPreviousLoansBeforeLoan::DOUBLE, 0) AS NoOfPreviousLoansBeforeLoan,
  coalesce(AppliedAmount - Amount, 0) AS AmountNotGranted, label
FROM labelled
