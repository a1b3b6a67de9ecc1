SELECT Date AS date_text,
       CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(Date, '%Y-%m-%d')::DATE END AS parsed,
       count(*) AS rows
FROM repayment_export GROUP BY Date
