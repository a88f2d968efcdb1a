-- States ranked by the mean of their percent ranks in exposure burden, unrounded vehicles per
-- household and the health correlation (each rank among the states that have the measure).
WITH market AS (
  WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
  '), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
  '), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
  '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
  '), '%Y-%m-%d')::DATE END AS d FROM aqi),
  pop AS (SELECT state, sum(value) * 1000 AS population FROM population_projection WHERE gender = 'Total' AND year = 2025 GROUP BY state),
  veh AS (SELECT state, sum(value) AS total_vehicles FROM vahan WHERE TRUE AND year = 2025 GROUP BY state),
  hd AS (SELECT state, year(d) AS year, count(DISTINCT d) AS days FROM a WHERE aqi_value > 150 AND d IS NOT NULL AND year(d) = 2025 GROUP BY state, year(d)),
  j AS (SELECT veh.state, veh.total_vehicles, pop.population, coalesce(hd.days, 0) AS days
        FROM veh JOIN pop ON veh.state = pop.state
        LEFT JOIN hd ON veh.state = hd.state AND hd.year = 2025)
  SELECT state, total_vehicles::BIGINT AS total_vehicles, population,
         round((CASE WHEN population <> 0 THEN total_vehicles / population END)::VARCHAR::DECIMAL(38,20), 4)::DOUBLE AS per_capita_vehicles,
         days * population / 1e6 AS aqi_burden, population / 4.5 AS households,
         round((CASE WHEN population <> 0 THEN total_vehicles / (population / 4.5) END)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS vehicles_per_hh
  FROM j
),
health AS (
  WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
  '), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
  '), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
  '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
  '), '%Y-%m-%d')::DATE END AS d FROM aqi), i AS (SELECT *, CASE WHEN regexp_full_match(trim(outbreak_starting_date, ' 	
  '), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(outbreak_starting_date, ' 	
  '), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(outbreak_starting_date, ' 	
  '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(outbreak_starting_date, ' 	
  '), '%Y-%m-%d')::DATE END AS sd, CASE WHEN regexp_full_match(trim(reporting_date, ' 	
  '), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(reporting_date, ' 	
  '), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(reporting_date, ' 	
  '), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(reporting_date, ' 	
  '), '%Y-%m-%d')::DATE END AS rd FROM idsp),
  x AS (SELECT state, year(sd) AS y, month(sd) AS m, sum(cases) AS x FROM i
        WHERE disease_illness_name IN ('Chickenpox', 'Fever with Rash', 'Measles', 'Acute Diarrheal Disease') AND sd IS NOT NULL GROUP BY state, year(sd), month(sd)),
  yv AS (SELECT state, year(d) AS y, month(d) AS m, avg(aqi_value) AS v FROM a
        WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY state, year(d), month(d)),
  j AS (SELECT x.state, x.x, yv.v FROM x JOIN yv ON x.state = yv.state AND x.y = yv.y AND x.m = yv.m),
  mu AS (SELECT state, count(*) AS n, avg(x) AS mx, avg(v) AS my, stddev_pop(x) AS sx, stddev_pop(v) AS sy FROM j GROUP BY state),
  c AS (SELECT j.state, sum((j.x - mu.mx) * (j.v - mu.my)) / (max(mu.n) - 1) AS cov, max(mu.sx) AS sx, max(mu.sy) AS sy
        FROM j JOIN mu ON j.state = mu.state WHERE mu.n >= 2 AND mu.sx > 0 AND mu.sy > 0 GROUP BY j.state)
  SELECT 'Overall' AS scope, sum(cov) / sum(sx * sy) AS correlation FROM c
  UNION ALL SELECT state, cov / (sx * sy) FROM c
),
s AS (
  SELECT market.state, market.aqi_burden,
         market.total_vehicles::DOUBLE / NULLIF(market.households, 0) AS vehicles_per_hh,
         health.correlation AS health_correlation
  FROM market LEFT JOIN health ON health.scope = market.state AND health.scope <> 'Overall'
),
r AS (
  SELECT *,
    CASE WHEN aqi_burden IS NOT NULL THEN percent_rank() OVER (PARTITION BY aqi_burden IS NULL ORDER BY aqi_burden) END AS burden_rank_pct,
    CASE WHEN vehicles_per_hh IS NOT NULL THEN percent_rank() OVER (PARTITION BY vehicles_per_hh IS NULL ORDER BY vehicles_per_hh) END AS vehicles_rank_pct,
    CASE WHEN health_correlation IS NOT NULL THEN percent_rank() OVER (PARTITION BY health_correlation IS NULL ORDER BY health_correlation) END AS health_rank_pct
  FROM s
),
sc AS (
  SELECT *,
    (coalesce(burden_rank_pct, 0) + coalesce(vehicles_rank_pct, 0) + coalesce(health_rank_pct, 0))
      / NULLIF((burden_rank_pct IS NOT NULL)::INT + (vehicles_rank_pct IS NOT NULL)::INT + (health_rank_pct IS NOT NULL)::INT, 0) AS demand_score
  FROM r
)
SELECT state, aqi_burden, vehicles_per_hh, health_correlation, burden_rank_pct, vehicles_rank_pct,
       health_rank_pct, demand_score,
       row_number() OVER (ORDER BY demand_score DESC NULLS LAST, state ASC NULLS FIRST) AS demand_rank
FROM sc
