WITH r AS (SELECT row_number() OVER () AS id, state,
       list_distinct(list_filter(list_transform(string_split(prominent_pollutants, ','), lambda p: upper(trim(p))), lambda p: p <> '')) AS names
  FROM aqi WHERE aqi_value >= 151 AND state IS NOT NULL),
e AS (SELECT id, state, unnest(names) AS pollutant FROM r),
s AS (SELECT state, pollutant, count(*) AS named_rows,
             row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, pollutant) AS step FROM e GROUP BY state, pollutant),
c AS (SELECT id, state, max(step) AS step FROM e JOIN s USING (state, pollutant) GROUP BY id, state)
SELECT state, step, pollutant, named_rows,
       (SELECT count(*) FILTER (c.step <= s.step) / count(*) FROM c WHERE c.state = s.state) AS coverage
FROM s
