WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
y AS (SELECT state, year(d)::INTEGER AS year, avg(aqi_value) AS avg_aqi, count(*)::BIGINT AS readings FROM a
      WHERE state IS NOT NULL AND aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY state, year(d))
SELECT year, state, avg_aqi, readings, dense_rank() OVER (PARTITION BY year ORDER BY avg_aqi DESC)::INTEGER AS rank FROM y
