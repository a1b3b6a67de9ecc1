SELECT year(DefaultDate)::INT AS Year, month(DefaultDate)::INT AS Month, count(*) AS Defaults
FROM loans WHERE DefaultDate >= DATE '2015-01-01' GROUP BY 1, 2
