SELECT min(LoanDate) AS min, max(LoanDate) AS max FROM loans
