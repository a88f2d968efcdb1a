WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi)
SELECT year(d)::INTEGER AS year, month(d)::INTEGER AS month,
       count(*) FILTER (received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS first_load,
       count(*) FILTER (received_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS second_load
FROM a WHERE d IS NOT NULL AND trim(state) <> '' AND trim(area) <> ''
GROUP BY year(d), month(d)
