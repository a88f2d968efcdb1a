WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
p AS (SELECT state, month(d)::INTEGER AS month, avg(aqi_value) AS avg_aqi FROM a
      WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY state, month(d))
SELECT state, month, avg_aqi FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY avg_aqi DESC, month) AS rn FROM p) WHERE rn = 1
