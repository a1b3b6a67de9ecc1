SELECT DISTINCT Rating FROM loans WHERE Rating IS NOT NULL ORDER BY Rating
