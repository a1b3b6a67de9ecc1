SELECT LoanId, PartyId, LoanDate, Status FROM loans
WHERE LoanId NOT IN (SELECT LoanID FROM repayments WHERE LoanID IS NOT NULL)
