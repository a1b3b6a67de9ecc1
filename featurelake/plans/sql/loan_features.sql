SELECT LoanId, DATE '2021-12-31' AS run_date,
  CAST(CASE WHEN NewCreditCustomer THEN 1 WHEN NOT NewCreditCustomer THEN 0 END AS DOUBLE) AS NewCreditCustomer,
  coalesce(VerificationType::DOUBLE, 0) AS VerificationType, coalesce(Interest::DOUBLE, 0) AS Interest,
  coalesce(LoanDuration::DOUBLE, 0) AS LoanDuration, coalesce(MonthlyPayment::DOUBLE, 0) AS MonthlyPayment,
  coalesce(NoOfPreviousLoansBeforeLoan::DOUBLE, 0) AS NoOfPreviousLoansBeforeLoan,
  coalesce(PreviousRepaymentsBeforeLoan::DOUBLE, 0) AS PreviousRepaymentsBeforeLoan,
  coalesce(AmountOfPreviousLoansBeforeLoan::DOUBLE, 0) AS AmountOfPreviousLoansBeforeLoan,
  coalesce(AppliedAmount - Amount, 0) AS AmountNotGranted, coalesce(Amount::DOUBLE, 0) AS Amount,
  CAST(MaturityDate_Last - MaturityDate_Original AS DOUBLE) AS MaturityDateDelay,
  coalesce(UseOfLoan, -1) AS UseOfLoan,
  CASE WHEN ActiveScheduleFirstPaymentReached THEN 1 WHEN NOT ActiveScheduleFirstPaymentReached THEN 0 END AS ActiveScheduleFirstPaymentReached,
  label
FROM labelled
