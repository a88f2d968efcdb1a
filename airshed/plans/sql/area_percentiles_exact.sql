SELECT area, count(*)::BIGINT AS n, quantile_cont(aqi_value, 0.5) AS p50, quantile_cont(aqi_value, 0.9) AS p90,
       quantile_cont(aqi_value, 0.99) AS p99, max(aqi_value) AS max_aqi
FROM aqi WHERE area IS NOT NULL AND aqi_value IS NOT NULL GROUP BY area
