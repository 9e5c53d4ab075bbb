-- Labels shifted 1, 3, 5, 7 rows ahead per cell.
WITH @include(labels)@,
lt AS (
  SELECT cell_id, date, 'flood' AS target, flood_target AS y FROM labels
  UNION ALL SELECT cell_id, date, 'heatwave', heatwave_target FROM labels
  UNION ALL SELECT cell_id, date, 'compound', compound_target FROM labels
),
h AS (SELECT unnest([1, 3, 5, 7]) AS horizon),
x AS (
  SELECT cell_id, date, target, horizon,
         lead(y, horizon) OVER (PARTITION BY cell_id, target, horizon ORDER BY date) AS y_lead
  FROM lt, h
)
SELECT cell_id, date, target, CAST(horizon AS INTEGER) AS horizon, CAST(y_lead AS INTEGER) AS y_lead
FROM x WHERE y_lead IS NOT NULL
