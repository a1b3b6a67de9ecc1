SELECT Entity_name, min(Date) AS first_day, max(Date) AS last_day, count(*) AS days
FROM (SELECT Entity_name, Date, Date - CAST(row_number() OVER (PARTITION BY Entity_name ORDER BY Date) AS INT) AS island
      FROM monitoring_log WHERE Is_Drift)
GROUP BY Entity_name, island
