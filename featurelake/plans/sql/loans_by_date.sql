SELECT LoanId, LoanDate, Amount FROM loans ORDER BY LoanDate NULLS FIRST, LoanId
