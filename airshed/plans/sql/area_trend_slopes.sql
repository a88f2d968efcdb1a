WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
g AS (SELECT area, count(aqi_value) AS n, count(CASE WHEN d IS NOT NULL THEN aqi_value END) AS dated_n,
             avg(aqi_value) AS avg_aqi,
             CASE WHEN count(DISTINCT CASE WHEN aqi_value IS NOT NULL THEN d END) >= 2
                  THEN regr_slope(aqi_value, CASE WHEN aqi_value IS NOT NULL THEN (d - DATE '1970-01-01') END) END AS slope,
             count(CASE WHEN aqi_value >= 151 THEN 1 END) AS unhealthy
      FROM a WHERE area IS NOT NULL GROUP BY area HAVING count(aqi_value) >= 10)
SELECT area, n::BIGINT AS n, dated_n::BIGINT AS dated_n, avg_aqi, slope FROM g
