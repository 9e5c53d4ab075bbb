-- Yearly counts of labelled days per cell.
WITH @include(labels)@
SELECT cell_id, CAST(year(date) AS INTEGER) AS year, count(*) AS days,
       sum(flood_target) AS flood_days, sum(heatwave_target) AS heatwave_days,
       sum(compound_target) AS compound_days,
       sum(heatwave_target) / count(*) AS heatwave_share
FROM labels GROUP BY 1, 2
