WITH a AS (SELECT state, area, aqi_value, received_at,
       CASE WHEN regexp_full_match(trim(date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '%d-%m-%Y')::DATE
            WHEN regexp_full_match(trim(date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '%Y-%m-%d')::DATE END AS d FROM aqi),
v AS (SELECT *, timezone('UTC', received_at)::DATE <= last_day(d) + 2 AS early FROM a
      WHERE d IS NOT NULL AND trim(state) <> '' AND trim(area) <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d, state, area ORDER BY received_at DESC, aqi_value DESC NULLS LAST) AS n,
                  row_number() OVER (PARTITION BY d, state, area, early ORDER BY received_at DESC, aqi_value DESC NULLS LAST) AS m FROM v),
f AS (SELECT state, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
             count(CASE WHEN early AND m = 1 THEN aqi_value END) AS early_readings, avg(CASE WHEN early AND m = 1 THEN aqi_value END) AS early_avg,
             count(CASE WHEN n = 1 THEN aqi_value END) AS final_readings, avg(CASE WHEN n = 1 THEN aqi_value END) AS final_avg
      FROM ranked GROUP BY ALL)
SELECT *, CASE WHEN early_avg <> 0 THEN (final_avg - early_avg) / early_avg * 100 END AS revision_pct FROM f
