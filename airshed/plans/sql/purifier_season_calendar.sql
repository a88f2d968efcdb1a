WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
p AS (SELECT state, month(d)::INTEGER AS month, avg(aqi_value) AS avg_aqi FROM a WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY state, month(d)),
s AS (SELECT state, avg(aqi_value) AS state_avg_aqi FROM a WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY state)
SELECT p.state, p.month, p.avg_aqi, s.state_avg_aqi, CASE WHEN s.state_avg_aqi <> 0 THEN p.avg_aqi / s.state_avg_aqi END AS ratio,
       coalesce(CASE WHEN s.state_avg_aqi <> 0 THEN p.avg_aqi / s.state_avg_aqi END >= 1.1, FALSE) AS campaign_month
FROM p JOIN s ON p.state IS NOT DISTINCT FROM s.state
