SELECT LoanId, Age,
       CASE WHEN Age IS NULL THEN NULL
            ELSE CAST(least(floor(Age / 5), 15) * 5 AS INT)::VARCHAR || '-' || CAST(least(floor(Age / 5), 15) * 5 + 5 AS INT)::VARCHAR END AS AgeGroup
FROM loans
