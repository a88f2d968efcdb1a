WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
y AS (SELECT area, year(d)::INTEGER AS year, avg(aqi_value) AS avg_aqi, count(*)::BIGINT AS readings FROM a
      WHERE area IS NOT NULL AND aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY area, year(d))
SELECT y.area, y.year, y.avg_aqi, y.readings, p.avg_aqi AS prev_avg_aqi,
       CASE WHEN p.avg_aqi <> 0 THEN (y.avg_aqi - p.avg_aqi) / p.avg_aqi * 100 END AS change_pct
FROM y LEFT JOIN y p ON y.area = p.area AND p.year = y.year - 1
