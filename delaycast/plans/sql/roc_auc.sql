WITH auc_h AS (SELECT run_name, delay_probability AS s, sum(CASE WHEN delayed = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
             sum(CASE WHEN delayed = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg FROM scored_holdout WHERE delay_probability IS NOT NULL GROUP BY ALL),
auc_c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_name ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS below FROM auc_h),
auc AS (SELECT run_name, CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS roc_auc FROM auc_c GROUP BY run_name)
SELECT * FROM auc
