WITH req(position, column_name) AS (VALUES (1, 'country'), (2, 'managed_by'), (3, 'fulfill_via'), (4, 'vendor_inco_term'), (5, 'shipment_mode'), (6, 'product_group'), (7, 'sub_classification'), (8, 'vendor'), (9, 'brand'), (10, 'dosage_form'), (11, 'manufacturing_site'), (12, 'first_line_designation'), (13, 'line_item_quantity'), (14, 'line_item_value'), (15, 'weight'), (16, 'freight_cost'), (17, 'scheduled_delivery_date'), (18, 'delivered_date')),
cols AS (SELECT column_name FROM (DESCRIBE delivery_history))
SELECT CAST(position AS INTEGER) AS position, column_name,
  column_name IN (SELECT column_name FROM cols) AS present FROM req
