WITH ctrials AS (SELECT * FROM scored_holdout WHERE split = 'validation' AND regexp_full_match(run_name, 'classifier_trial_[0-9]+')),
rtrials AS (SELECT * FROM scored_holdout WHERE split = 'validation' AND regexp_full_match(run_name, 'regressor_trial_[0-9]+')),
sweep_c AS (SELECT run_name, g.i / 100.0 AS threshold,
    count_if(delayed <> 1 AND NOT delay_probability >= g.i / 100.0)::BIGINT AS tn, count_if(delayed <> 1 AND delay_probability >= g.i / 100.0)::BIGINT AS fp,
    count_if(delayed = 1 AND NOT delay_probability >= g.i / 100.0)::BIGINT AS fn, count_if(delayed = 1 AND delay_probability >= g.i / 100.0)::BIGINT AS tp
  FROM ctrials CROSS JOIN range(15, 81) g(i) WHERE delay_probability IS NOT NULL GROUP BY run_name, g.i),
sweep AS (SELECT run_name, threshold, CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy,   CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,   CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,   CASE WHEN 2 * tp + fp + fn > 0 THEN (2 * tp)::DOUBLE / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM sweep_c),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, precision DESC, threshold ASC) AS r
           FROM sweep WHERE recall >= 0.65) WHERE r = 1),
auc_h AS (SELECT run_name, delay_probability AS s, sum(CASE WHEN delayed = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
             sum(CASE WHEN delayed = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg FROM ctrials WHERE delay_probability IS NOT NULL GROUP BY ALL),
auc_c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_name ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS below FROM auc_h),
auc AS (SELECT run_name, CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS roc_auc FROM auc_c GROUP BY run_name),
winner AS (SELECT c.run_name, c.threshold, c.f1, a.roc_auc FROM chosen c JOIN auc a USING (run_name)
           ORDER BY c.f1 DESC, a.roc_auc DESC, CAST(regexp_extract(c.run_name, '([0-9]+)$', 1) AS INTEGER) ASC LIMIT 1),
rmetrics AS (SELECT run_name, count(*)::BIGINT AS rows, avg(abs(delay_days - predicted_delay_days)) AS mae,
  sqrt(avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days))) AS rmse,
  CASE WHEN var_pop(delay_days) = 0 THEN CASE WHEN avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days)) / var_pop(delay_days) END AS r2
FROM rtrials WHERE predicted_delay_days IS NOT NULL GROUP BY run_name),
rwinner AS (SELECT run_name, mae, rmse, r2 FROM rmetrics ORDER BY mae ASC, CAST(regexp_extract(run_name, '([0-9]+)$', 1) AS INTEGER) ASC LIMIT 1),
test AS (SELECT * FROM scored_holdout WHERE split = 'test' AND run_name IN ('production', 'candidate')),
cls_p AS (SELECT run_name, tp, fp, fn FROM (SELECT run_name, 0.5::DOUBLE AS threshold,
  count_if(delayed <> 1 AND NOT delay_probability >= 0.5)::BIGINT AS tn, count_if(delayed <> 1 AND delay_probability >= 0.5)::BIGINT AS fp,
  count_if(delayed = 1 AND NOT delay_probability >= 0.5)::BIGINT AS fn, count_if(delayed = 1 AND delay_probability >= 0.5)::BIGINT AS tp
FROM test WHERE delay_probability IS NOT NULL GROUP BY run_name) WHERE run_name = 'production'),
cls_c AS (SELECT 'candidate' AS run_name,
    count_if(delayed = 1 AND delay_probability >= (SELECT threshold FROM winner))::BIGINT AS tp,
    count_if(delayed <> 1 AND delay_probability >= (SELECT threshold FROM winner))::BIGINT AS fp,
    count_if(delayed = 1 AND NOT delay_probability >= (SELECT threshold FROM winner))::BIGINT AS fn
  FROM test WHERE run_name = 'candidate' AND delay_probability IS NOT NULL),
cls AS (SELECT run_name, CASE WHEN 2 * tp + fp + fn > 0 THEN (2 * tp)::DOUBLE / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
           CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall FROM (SELECT * FROM cls_p UNION ALL SELECT * FROM cls_c)),
tauc_h AS (SELECT run_name, delay_probability AS s, sum(CASE WHEN delayed = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
             sum(CASE WHEN delayed = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg FROM test WHERE delay_probability IS NOT NULL GROUP BY ALL),
tauc_c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_name ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS below FROM tauc_h),
tauc AS (SELECT run_name, CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS roc_auc FROM tauc_c GROUP BY run_name),
treg AS (SELECT run_name, count(*)::BIGINT AS rows, avg(abs(delay_days - predicted_delay_days)) AS mae,
  sqrt(avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days))) AS rmse,
  CASE WHEN var_pop(delay_days) = 0 THEN CASE WHEN avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days)) / var_pop(delay_days) END AS r2
FROM test WHERE predicted_delay_days IS NOT NULL GROUP BY run_name),
long AS (SELECT run_name, 'f1' AS metric, f1 AS v FROM cls UNION ALL SELECT run_name, 'recall', recall FROM cls UNION ALL
         SELECT run_name, 'roc_auc', roc_auc FROM tauc UNION ALL SELECT run_name, 'mae', mae FROM treg UNION ALL
         SELECT run_name, 'rmse', rmse FROM treg UNION ALL SELECT run_name, 'r2', r2 FROM treg),
paired AS (SELECT metric, max(CASE WHEN run_name = 'production' THEN v END) AS baseline,
                  max(CASE WHEN run_name = 'candidate' THEN v END) AS candidate FROM long GROUP BY metric),
improvement AS (SELECT metric, baseline, candidate,
   CASE WHEN baseline <> 0 THEN 100.0 * (CASE WHEN metric IN ('mae', 'rmse') THEN baseline - candidate ELSE candidate - baseline END) / abs(baseline) END AS gain_pct
 FROM paired)
SELECT * FROM improvement
