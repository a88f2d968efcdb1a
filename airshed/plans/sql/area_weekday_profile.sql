WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
mx AS (SELECT max(d) AS dmax FROM a)
SELECT area, (dayofweek(d) + 1)::INTEGER AS day_of_week, avg(aqi_value) AS avg_aqi, count(*)::BIGINT AS readings
FROM a, mx WHERE d BETWEEN (dmax - INTERVAL 12 MONTH)::DATE AND dmax AND area IS NOT NULL AND aqi_value IS NOT NULL
GROUP BY area, dayofweek(d)
