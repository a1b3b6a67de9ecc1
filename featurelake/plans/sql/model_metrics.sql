WITH scored AS (SELECT label, CASE WHEN coalesce(Interest > 30, false) THEN 1 ELSE 0 END AS prediction, coalesce(Interest, 0) AS score FROM labelled),
conf AS (
  SELECT CAST(count_if(label = 1 AND prediction = 1) AS DOUBLE) AS tp, CAST(count_if(label = 0 AND prediction = 1) AS DOUBLE) AS fp,
         CAST(count_if(label = 0 AND prediction = 0) AS DOUBLE) AS tn, CAST(count_if(label = 1 AND prediction = 0) AS DOUBLE) AS fn
  FROM scored
),
per_score AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY 1),
ranked AS (SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM per_score),
auc AS (SELECT sum(pos * (coalesce(below, 0) + 0.5 * neg)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc FROM ranked),
m AS (
  SELECT (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
  FROM conf
)
SELECT 'accuracy' AS metric, accuracy AS value FROM m
UNION ALL SELECT 'precision', precision FROM m
UNION ALL SELECT 'recall', recall FROM m
UNION ALL SELECT 'f1', 2 * precision * recall / nullif(precision + recall, 0) FROM m
UNION ALL SELECT 'roc_auc', roc_auc FROM auc
