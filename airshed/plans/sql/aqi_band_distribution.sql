WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
c AS (SELECT state, year(d)::INTEGER AS year, CASE WHEN aqi_value <= 50 THEN 'Good' WHEN aqi_value <= 100 THEN 'Satisfactory' WHEN aqi_value <= 200 THEN 'Moderate' WHEN aqi_value <= 300 THEN 'Poor' WHEN aqi_value <= 400 THEN 'Very Poor' ELSE 'Severe' END AS band, count(*) AS readings FROM a
      WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY state, year(d), CASE WHEN aqi_value <= 50 THEN 'Good' WHEN aqi_value <= 100 THEN 'Satisfactory' WHEN aqi_value <= 200 THEN 'Moderate' WHEN aqi_value <= 300 THEN 'Poor' WHEN aqi_value <= 400 THEN 'Very Poor' ELSE 'Severe' END)
SELECT state, year, band, readings::BIGINT AS readings, readings / sum(readings) OVER (PARTITION BY state, year) AS share FROM c
