SELECT 'false_negative_rate' AS metric,
       CAST(count_if(label = 1 AND NOT coalesce(Interest > 30, false)) AS DOUBLE) / nullif(count_if(label = 1), 0) AS value
FROM labelled
