ev AS (SELECT DISTINCT * FROM flood_events),
sel AS (
  SELECT * FROM ev
  WHERE coalesce(contains(primary_country, 'Veridia'), false)
     OR coalesce(contains(country, 'Veridia'), false)
     OR coalesce(contains(gfd_country_name, 'VERIDIA'), false)
),
iv0 AS (
  SELECT *,
         CAST(try_strptime(regexp_extract(system_index, 'From_([0-9]{8})_to_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS s0,
         CAST(try_strptime(regexp_extract(system_index, 'From_([0-9]{8})_to_([0-9]{8})', 2), '%Y%m%d') AS DATE) AS e0
  FROM sel
),
iv AS (
  SELECT *, CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN s0 END AS s,
            CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN e0 END AS e
  FROM iv0
),
days AS (
  SELECT event_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
  FROM iv WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
)
