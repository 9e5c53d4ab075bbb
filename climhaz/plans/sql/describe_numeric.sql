-- Summary statistics of each station measure.
SELECT 'T2M' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CASE WHEN isnan(T2M) OR T2M = -999 THEN NULL ELSE T2M END AS x FROM station_daily)
UNION ALL SELECT 'T2M_MAX' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CASE WHEN isnan(T2M_MAX) OR T2M_MAX = -999 THEN NULL ELSE T2M_MAX END AS x FROM station_daily)
UNION ALL SELECT 'T2M_MIN' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CASE WHEN isnan(T2M_MIN) OR T2M_MIN = -999 THEN NULL ELSE T2M_MIN END AS x FROM station_daily)
UNION ALL SELECT 'T2MDEW' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CASE WHEN isnan(T2MDEW) OR T2MDEW = -999 THEN NULL ELSE T2MDEW END AS x FROM station_daily)
UNION ALL SELECT 'RH2M' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CASE WHEN isnan(RH2M) OR RH2M = -999 THEN NULL ELSE RH2M END AS x FROM station_daily)
UNION ALL SELECT 'WS10M' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CASE WHEN isnan(WS10M) OR WS10M = -999 THEN NULL ELSE WS10M END AS x FROM station_daily)
UNION ALL SELECT 'PS' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CASE WHEN isnan(PS) OR PS = -999 THEN NULL ELSE PS END AS x FROM station_daily)
UNION ALL SELECT 'PRECTOTCORR' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CASE WHEN isnan(PRECTOTCORR) OR PRECTOTCORR = -999 THEN NULL ELSE PRECTOTCORR END AS x FROM station_daily)
