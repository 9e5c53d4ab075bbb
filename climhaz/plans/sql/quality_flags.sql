-- Missing, sentinel-minimum and negative-rain flags from the column profile.
WITH @include(column_profile)@
SELECT dataset, "column", 'missing' AS flag, missing_pct AS value FROM profile WHERE missing > 0
UNION ALL SELECT dataset, "column", 'sentinel_min', min_value FROM profile WHERE min_value = -999
UNION ALL SELECT dataset, "column", 'negative_rain', min_value FROM profile
  WHERE (contains(lower("column"), 'rain') OR contains(lower("column"), 'precip')) AND min_value < 0 AND min_value <> -999
