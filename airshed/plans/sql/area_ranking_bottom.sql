WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
g AS (SELECT area, avg(aqi_value) AS m, count(*) AS cnt FROM a
      WHERE d BETWEEN DATE '2024-12-01' AND DATE '2026-05-31' AND aqi_value IS NOT NULL GROUP BY area)
SELECT area, round((m)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS avg_aqi, cnt::BIGINT AS observation_count FROM g
ORDER BY cnt ASC, area ASC NULLS FIRST LIMIT 5
