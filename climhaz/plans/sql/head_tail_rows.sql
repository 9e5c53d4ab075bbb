-- First and last five station rows in a stated order.
SELECT * FROM (SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY "date" ASC NULLS FIRST, "state" ASC NULLS FIRST, "city" ASC NULLS FIRST, "latitude" ASC NULLS FIRST, "longitude" ASC NULLS FIRST, "T2M" ASC NULLS FIRST, "T2M_MAX" ASC NULLS FIRST, "T2M_MIN" ASC NULLS FIRST, "T2MDEW" ASC NULLS FIRST, "RH2M" ASC NULLS FIRST, "WS10M" ASC NULLS FIRST, "PS" ASC NULLS FIRST, "PRECTOTCORR" ASC NULLS FIRST) AS INTEGER) AS position, "date", "state", "city", "latitude", "longitude", "T2M", "T2M_MAX", "T2M_MIN", "T2MDEW", "RH2M", "WS10M", "PS", "PRECTOTCORR" FROM station_daily) WHERE position <= 5
UNION ALL
SELECT * FROM (SELECT 'tail' AS part, CAST(row_number() OVER (ORDER BY "date" DESC NULLS LAST, "state" DESC NULLS LAST, "city" DESC NULLS LAST, "latitude" DESC NULLS LAST, "longitude" DESC NULLS LAST, "T2M" DESC NULLS LAST, "T2M_MAX" DESC NULLS LAST, "T2M_MIN" DESC NULLS LAST, "T2MDEW" DESC NULLS LAST, "RH2M" DESC NULLS LAST, "WS10M" DESC NULLS LAST, "PS" DESC NULLS LAST, "PRECTOTCORR" DESC NULLS LAST) AS INTEGER) AS position, "date", "state", "city", "latitude", "longitude", "T2M", "T2M_MAX", "T2M_MIN", "T2MDEW", "RH2M", "WS10M", "PS", "PRECTOTCORR" FROM station_daily) WHERE position <= 5
