SELECT champion_accuracy, challenger_accuracy,
       CASE WHEN challenger_accuracy >= champion_accuracy THEN 'challenger' ELSE 'champion' END AS winner
FROM (
  SELECT avg(CASE WHEN (CASE WHEN coalesce(Interest > 30, false) THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS champion_accuracy,
         avg(CASE WHEN (CASE WHEN coalesce(DebtToIncome > 40, false) THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS challenger_accuracy
  FROM labelled)
