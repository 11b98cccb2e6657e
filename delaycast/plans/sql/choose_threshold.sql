WITH sweep_c AS (SELECT run_name, g.i / 100.0 AS threshold,
    count_if(delayed <> 1 AND NOT delay_probability >= g.i / 100.0)::BIGINT AS tn, count_if(delayed <> 1 AND delay_probability >= g.i / 100.0)::BIGINT AS fp,
    count_if(delayed = 1 AND NOT delay_probability >= g.i / 100.0)::BIGINT AS fn, count_if(delayed = 1 AND delay_probability >= g.i / 100.0)::BIGINT AS tp
  FROM scored_holdout CROSS JOIN range(15, 81) g(i) WHERE delay_probability IS NOT NULL GROUP BY run_name, g.i),
sweep AS (SELECT run_name, threshold, CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy,   CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,   CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,   CASE WHEN 2 * tp + fp + fn > 0 THEN (2 * tp)::DOUBLE / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM sweep_c),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, precision DESC, threshold ASC) AS r
           FROM sweep WHERE recall >= 0.65) WHERE r = 1)
SELECT run_name, threshold, accuracy, precision, recall, f1 FROM chosen
