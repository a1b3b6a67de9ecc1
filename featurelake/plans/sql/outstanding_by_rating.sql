SELECT Rating, count(*) AS loans, count_if(Status <> 'Repaid') AS open_loans,
       sum(CASE WHEN Status <> 'Repaid' THEN PrincipalBalance END) AS outstanding_principal,
       count_if(DefaultDate IS NOT NULL) AS defaulted_loans
FROM loans GROUP BY Rating
