WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi)
SELECT air_quality_status, count(*)::BIGINT AS days FROM a
WHERE area = 'Bengaluru' AND d BETWEEN DATE '2025-03-01' AND DATE '2025-05-31' AND air_quality_status IS NOT NULL
GROUP BY air_quality_status
