WITH c AS (SELECT run_name, 0.5::DOUBLE AS threshold,
  count_if(delayed <> 1 AND NOT delay_probability >= 0.5)::BIGINT AS tn, count_if(delayed <> 1 AND delay_probability >= 0.5)::BIGINT AS fp,
  count_if(delayed = 1 AND NOT delay_probability >= 0.5)::BIGINT AS fn, count_if(delayed = 1 AND delay_probability >= 0.5)::BIGINT AS tp
FROM scored_holdout WHERE delay_probability IS NOT NULL GROUP BY run_name)
SELECT run_name, threshold, tn, fp, fn, tp, CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN (2 * tp)::DOUBLE / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c
