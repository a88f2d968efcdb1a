WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi)
SELECT d AS date, count(DISTINCT area)::BIGINT AS severe_areas, count(*)::BIGINT AS severe_rows, max(aqi_value) AS max_aqi
FROM a WHERE area IS NOT NULL AND d IS NOT NULL AND aqi_value > 400 GROUP BY d ORDER BY severe_areas DESC, date ASC LIMIT 20
