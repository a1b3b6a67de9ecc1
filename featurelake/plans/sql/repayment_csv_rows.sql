SELECT nullif(ReportAsOfEOD, '') AS ReportAsOfEOD, nullif(LoanID, '') AS LoanID, nullif(Date, '') AS Date,
       PrincipalRepayment, InterestRepayment, LateFeesRepayment
FROM repayment_export
