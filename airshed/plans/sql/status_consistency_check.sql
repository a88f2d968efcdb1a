SELECT date, state, area, aqi_value, air_quality_status, CASE WHEN aqi_value <= 50 THEN 'Good' WHEN aqi_value <= 100 THEN 'Satisfactory' WHEN aqi_value <= 200 THEN 'Moderate' WHEN aqi_value <= 300 THEN 'Poor' WHEN aqi_value <= 400 THEN 'Very Poor' ELSE 'Severe' END AS expected_status FROM aqi
WHERE aqi_value IS NOT NULL AND air_quality_status IS NOT NULL AND lower(trim(air_quality_status)) <> lower(CASE WHEN aqi_value <= 50 THEN 'Good' WHEN aqi_value <= 100 THEN 'Satisfactory' WHEN aqi_value <= 200 THEN 'Moderate' WHEN aqi_value <= 300 THEN 'Poor' WHEN aqi_value <= 400 THEN 'Very Poor' ELSE 'Severe' END)
