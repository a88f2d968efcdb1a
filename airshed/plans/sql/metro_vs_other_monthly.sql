WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
g AS (SELECT year(d)::INTEGER AS year, month(d)::INTEGER AS month,
        avg(CASE WHEN area IN ('Delhi', 'Mumbai', 'Chennai', 'Kolkata', 'Bengaluru', 'Hyderabad', 'Ahmedabad', 'Pune') THEN aqi_value END) AS metro_avg,
        avg(CASE WHEN area NOT IN ('Delhi', 'Mumbai', 'Chennai', 'Kolkata', 'Bengaluru', 'Hyderabad', 'Ahmedabad', 'Pune') THEN aqi_value END) AS other_avg,
        count(CASE WHEN area IN ('Delhi', 'Mumbai', 'Chennai', 'Kolkata', 'Bengaluru', 'Hyderabad', 'Ahmedabad', 'Pune') THEN 1 END)::BIGINT AS metro_rows,
        count(CASE WHEN area NOT IN ('Delhi', 'Mumbai', 'Chennai', 'Kolkata', 'Bengaluru', 'Hyderabad', 'Ahmedabad', 'Pune') THEN 1 END)::BIGINT AS other_rows
      FROM a WHERE area IS NOT NULL AND aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY year(d), month(d))
SELECT *, metro_avg - other_avg AS gap FROM g
