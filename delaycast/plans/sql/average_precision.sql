WITH h AS (SELECT run_name, delay_probability AS s, sum(CASE WHEN delayed = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos, count(*)::DOUBLE AS n
           FROM scored_holdout WHERE delay_probability IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cp, sum(n) OVER w AS cn FROM h
      WINDOW w AS (PARTITION BY run_name ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_name, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cn) / sum(pos) END AS pr_auc FROM c GROUP BY run_name
