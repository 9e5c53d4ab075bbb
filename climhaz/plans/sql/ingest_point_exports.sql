-- Point export files parsed into one row per file and date.
WITH f AS (SELECT file_path, string_split_regex(content, '\r?\n') AS l0 FROM point_files),
g AS (SELECT file_path, CASE WHEN l0[-1] = '' THEN l0[1:len(l0) - 1] ELSE l0 END AS lines FROM f),
h AS (SELECT file_path, lines, coalesce(list_position(lines, '-END HEADER-'), 0) AS m FROM g),
k AS (SELECT file_path, string_split(lines[m + 1], ',') AS header, unnest(lines[m + 2:]) AS line FROM h),
v AS (SELECT file_path, header, string_split(line, ',') AS x FROM k)
SELECT file_path,
       CAST(make_date(CAST(trim(x[list_position(header, 'YEAR')]) AS INTEGER), 1, 1) + (CAST(trim(x[list_position(header, 'DOY')]) AS INTEGER) - 1) AS DATE) AS date,
       nullif(CAST(trim(x[list_position(header, 'T2M')]) AS DOUBLE), -999) AS T2M, nullif(CAST(trim(x[list_position(header, 'T2M_MAX')]) AS DOUBLE), -999) AS T2M_MAX, nullif(CAST(trim(x[list_position(header, 'T2M_MIN')]) AS DOUBLE), -999) AS T2M_MIN, nullif(CAST(trim(x[list_position(header, 'T2MDEW')]) AS DOUBLE), -999) AS T2MDEW, nullif(CAST(trim(x[list_position(header, 'RH2M')]) AS DOUBLE), -999) AS RH2M, nullif(CAST(trim(x[list_position(header, 'WS10M')]) AS DOUBLE), -999) AS WS10M, nullif(CAST(trim(x[list_position(header, 'PS')]) AS DOUBLE), -999) AS PS, nullif(CAST(trim(x[list_position(header, 'PRECTOTCORR')]) AS DOUBLE), -999) AS PRECTOTCORR
FROM v
