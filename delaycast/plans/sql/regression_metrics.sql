SELECT run_name, count(*)::BIGINT AS rows, avg(abs(delay_days - predicted_delay_days)) AS mae,
  sqrt(avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days))) AS rmse,
  CASE WHEN var_pop(delay_days) = 0 THEN CASE WHEN avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((delay_days - predicted_delay_days) * (delay_days - predicted_delay_days)) / var_pop(delay_days) END AS r2
FROM scored_holdout WHERE predicted_delay_days IS NOT NULL GROUP BY run_name
