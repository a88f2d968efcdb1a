WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi)
SELECT state, year(d)::INTEGER AS year, count(DISTINCT d)::BIGINT AS high_aqi_days FROM a
WHERE aqi_value > 150 AND d IS NOT NULL GROUP BY state, year(d)
