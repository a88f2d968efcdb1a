WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
r AS (SELECT area, state, d, aqi_value FROM a WHERE area IS NOT NULL AND d IS NOT NULL),
f AS (SELECT area, min(d) AS first_date FROM r GROUP BY area)
SELECT r.area, r.state, r.d AS date, r.aqi_value, f.first_date, (r.d - f.first_date)::INTEGER AS day_offset FROM r JOIN f ON r.area = f.area
