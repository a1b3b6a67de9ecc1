SELECT r.* FROM repayments r ANTI JOIN loans l ON r.LoanID = l.LoanId
