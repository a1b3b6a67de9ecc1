SELECT ListedOnUTC, listed_at, CAST(listed_at AS DATE) AS listed_day FROM (
  SELECT DISTINCT ListedOnUTC,
    CASE WHEN regexp_full_match(ListedOnUTC, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ListedOnUTC, '%Y-%m-%d %H:%M:%S') END AS listed_at
  FROM loan_export WHERE ListedOnUTC IS NOT NULL)
