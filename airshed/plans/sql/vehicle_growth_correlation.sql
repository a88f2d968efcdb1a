WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
r AS (SELECT state, year, month, sum(value) AS r FROM vahan GROUP BY state, year, month),
g AS (SELECT *, lag(r) OVER (PARTITION BY state ORDER BY year, month) AS p FROM r),
gr AS (SELECT state, year, month, CASE WHEN p <> 0 THEN (r - p)::DOUBLE / p END AS growth FROM g),
s AS (SELECT state, year(d) AS year, month(d) AS month, count(CASE WHEN aqi_value > 200 THEN 1 END) AS spikes
      FROM a WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY state, year(d), month(d)),
j AS (SELECT s.state, s.spikes::DOUBLE AS x, coalesce(gr.growth, 0) AS y FROM s
      JOIN gr ON s.state = gr.state AND s.year = gr.year AND s.month = gr.month)
SELECT covar_samp(x, y) / (stddev_pop(x) * stddev_pop(y)) AS correlation FROM j
HAVING stddev_pop(x) > 0 AND stddev_pop(y) > 0
