SELECT Country, count(*) AS Defaults
FROM loans WHERE DefaultDate >= DATE '2015-01-01' AND year(DefaultDate) = 2019 AND Rating = 'C'
GROUP BY 1 ORDER BY 2 DESC
