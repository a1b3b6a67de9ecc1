SELECT month(DefaultDate)::INT AS Month, count(*) AS loans
FROM loans WHERE DefaultDate >= DATE '2015-01-01' GROUP BY 1
