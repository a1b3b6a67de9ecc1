SELECT count(*) AS rows, avg(CASE WHEN (CASE WHEN coalesce(Interest > 30, false) THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM labelled
