SELECT 'year' AS dimension, CAST(y AS VARCHAR) AS value, CAST(NULL AS INT) AS ord
FROM (SELECT min(year(DefaultDate)) lo, max(year(DefaultDate)) hi FROM loans WHERE DefaultDate >= DATE '2015-01-01'),
     range(lo, hi + 1) t(y)
UNION ALL
SELECT DISTINCT 'country', Country, CAST(NULL AS INT) FROM loans WHERE DefaultDate >= DATE '2015-01-01' AND Country IS NOT NULL
UNION ALL
SELECT 'rating', Rating, CAST(row_number() OVER (ORDER BY Rating) AS INT)
FROM (SELECT DISTINCT Rating FROM loans WHERE DefaultDate >= DATE '2015-01-01' AND Rating IS NOT NULL)
