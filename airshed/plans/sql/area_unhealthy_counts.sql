SELECT area, count(aqi_value)::BIGINT AS readings, count(CASE WHEN aqi_value >= 151 THEN 1 END)::BIGINT AS unhealthy_rows
FROM aqi WHERE area IS NOT NULL GROUP BY area
