-- Station panel with repeats dropped, dates parsed and sentinels nulled.
SELECT CAST(date AS DATE) AS date, state, city, latitude, longitude, CASE WHEN isnan(T2M) OR T2M = -999 THEN NULL ELSE T2M END AS T2M, CASE WHEN isnan(T2M_MAX) OR T2M_MAX = -999 THEN NULL ELSE T2M_MAX END AS T2M_MAX, CASE WHEN isnan(T2M_MIN) OR T2M_MIN = -999 THEN NULL ELSE T2M_MIN END AS T2M_MIN, CASE WHEN isnan(T2MDEW) OR T2MDEW = -999 THEN NULL ELSE T2MDEW END AS T2MDEW, CASE WHEN isnan(RH2M) OR RH2M = -999 THEN NULL ELSE RH2M END AS RH2M, CASE WHEN isnan(WS10M) OR WS10M = -999 THEN NULL ELSE WS10M END AS WS10M, CASE WHEN isnan(PS) OR PS = -999 THEN NULL ELSE PS END AS PS, CASE WHEN isnan(PRECTOTCORR) OR PRECTOTCORR = -999 THEN NULL ELSE PRECTOTCORR END AS PRECTOTCORR
FROM (SELECT DISTINCT * FROM station_daily)
