WITH f AS (SELECT DISTINCT forecast_id, request_id, model_version, delay_probability, predicted_delay_days FROM forecast_log),
r AS (SELECT request_id, shipment_id, available_budget, minimum_inventory, CASE WHEN line_item_value IS NULL OR (NOT isfinite(line_item_value) AND NOT isinf(line_item_value)) THEN NULL ELSE line_item_value + CASE WHEN NOT (NOT isfinite(freight_cost) AND NOT isinf(freight_cost)) AND freight_cost > 0 THEN freight_cost ELSE 0.0 END END AS shipment_cost FROM shipment_requests),
c AS (SELECT f.*, r.shipment_id, r.available_budget, r.minimum_inventory, r.shipment_cost,
        r.request_id IS NOT NULL AS found, coalesce(r.minimum_inventory, 0.0) AS inv
      FROM f LEFT JOIN r USING (request_id)),
v AS (SELECT *, CASE
   WHEN NOT found THEN 'unknown_request'
   WHEN NOT coalesce(isfinite(predicted_delay_days), false) THEN 'predicted_delay_days'
   WHEN NOT coalesce(isfinite(delay_probability), false) THEN 'delay_probability'
   WHEN NOT coalesce(isfinite(shipment_cost), false) THEN 'shipment_cost'
   WHEN NOT coalesce(isfinite(available_budget), false) THEN 'available_budget'
   WHEN NOT coalesce(isfinite(inv), false) THEN 'minimum_inventory'
   WHEN delay_probability < 0 OR delay_probability > 1 THEN 'probability_range'
   WHEN shipment_cost < 0 OR available_budget < 0 OR inv < 0 THEN 'negative_input'
 END AS reject_reason FROM c),
a AS (SELECT *, greatest(predicted_delay_days, 0.0) AS d,
        greatest(15000.0::DOUBLE, 1.1::DOUBLE * shipment_cost, 0.0::DOUBLE) AS top
      FROM v WHERE reject_reason IS NULL),
x AS (SELECT a.*, t.option, t.title, t.ord, t.action_risk_level, t.factor,
        CASE t.option WHEN 'A' THEN 15000.0::DOUBLE WHEN 'B' THEN 1.1::DOUBLE * shipment_cost ELSE 0.0::DOUBLE END AS cost,
        CASE t.option WHEN 'A' THEN 2.0::DOUBLE WHEN 'B' THEN 7.0::DOUBLE ELSE d END AS raw_delay_days
      FROM a CROSS JOIN (VALUES ('A', 'Air Freight', 0, 'LOW', 0.2::DOUBLE),
                                ('B', 'Secondary Supplier', 1, 'MEDIUM', 0.5::DOUBLE),
                                ('C', 'Delay Final Product Launch', 2, 'HIGH', 1.0::DOUBLE))
                   t(option, title, ord, action_risk_level, factor)),
s AS (SELECT *, greatest(raw_delay_days - inv, 0.0) AS expected_delay_days,
        cost <= available_budget AS feasible,
        CASE WHEN cost <= available_budget THEN 0.0 ELSE cost - available_budget END AS shortfall
      FROM x),
o AS (SELECT *, 0.3::DOUBLE * (cost / CASE WHEN top = 0 THEN 1.0 ELSE top END)
          + 0.45::DOUBLE * (expected_delay_days / greatest(d, 7.0::DOUBLE))
          + 0.25::DOUBLE * (delay_probability * factor) AS objective_score FROM s),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY forecast_id ORDER BY (NOT feasible), objective_score, ord) AS INTEGER) AS rank FROM o),
ranked AS (SELECT *, CASE rank WHEN 1 THEN 'RECOMMENDED' WHEN 2 THEN 'SECOND-BEST' ELSE 'THIRD-BEST' END AS recommendation_label,
        CASE WHEN delay_probability IS NULL OR (NOT isfinite(delay_probability) AND NOT isinf(delay_probability)) THEN NULL
             WHEN delay_probability >= 0.7 THEN 'HIGH' WHEN delay_probability >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
      FROM k)
SELECT DISTINCT forecast_id, violation FROM (
  SELECT forecast_id, 'negative_budget' AS violation FROM ranked WHERE available_budget < 0 UNION ALL
  SELECT forecast_id, 'negative_delay' FROM ranked WHERE expected_delay_days < 0 UNION ALL
  SELECT forecast_id, 'feasible_over_budget' FROM ranked WHERE feasible AND cost > available_budget UNION ALL
  SELECT forecast_id, 'infeasible_first' FROM ranked WHERE rank = 1 AND NOT feasible)
