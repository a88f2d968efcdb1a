WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
mx AS (SELECT max(d) AS dmax FROM a),
w AS (SELECT a.* FROM a, mx WHERE d BETWEEN (dmax - INTERVAL 12 MONTH)::DATE AND dmax AND aqi_value IS NOT NULL AND area IN ('Delhi', 'Mumbai', 'Chennai', 'Kolkata', 'Bengaluru', 'Hyderabad', 'Ahmedabad', 'Pune')),
g AS (SELECT area, avg(CASE WHEN dayofweek(d) NOT IN (0, 6) THEN aqi_value END) AS wd,
                   avg(CASE WHEN dayofweek(d) IN (0, 6) THEN aqi_value END) AS we FROM w GROUP BY area)
SELECT area, round((wd)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS weekday_avg_aqi, round((we)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS weekend_avg_aqi,
       round((CASE WHEN wd <> 0 THEN (wd - we) / wd * 100 END)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS improvement_pct FROM g
