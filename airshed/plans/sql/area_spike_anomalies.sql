WITH r AS (SELECT * FROM aqi WHERE area IS NOT NULL AND aqi_value IS NOT NULL),
m AS (SELECT area, avg(aqi_value) AS mu, stddev_pop(aqi_value) AS sd FROM r GROUP BY area HAVING stddev_pop(aqi_value) > 0)
SELECT r.area, r.state, r.date, r.aqi_value, (r.aqi_value - m.mu) / m.sd AS z FROM r JOIN m ON r.area = m.area
WHERE (r.aqi_value - m.mu) / m.sd >= 3
