WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
dd AS (SELECT area, d, avg(aqi_value) AS day_mean, max(aqi_value) AS day_max, sum(aqi_value) AS s, count(*) AS c FROM a
       WHERE area IS NOT NULL AND aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY area, d)
SELECT area, d AS date, day_mean,
       sum(s) OVER w / sum(c) OVER w AS rolling_mean_30d, (sum(c) OVER w)::BIGINT AS rolling_rows
FROM dd WINDOW w AS (PARTITION BY area ORDER BY d RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
