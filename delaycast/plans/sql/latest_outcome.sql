SELECT decision_id, outcome_id, actual_cost, actual_delay_days, evaluated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY decision_id ORDER BY evaluated_at DESC, outcome_id DESC) AS r FROM outcome_reports) WHERE r = 1
