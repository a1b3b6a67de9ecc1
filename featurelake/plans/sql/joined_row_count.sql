SELECT count(*) AS rows FROM joined
