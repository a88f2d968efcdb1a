WITH t AS (SELECT state, year, sum(value) AS r, count(DISTINCT month) AS mr FROM vahan GROUP BY state, year)
SELECT t.state, t.year, t.r::BIGINT AS registrations, t.mr::BIGINT AS months_reported, p.r::BIGINT AS prev_registrations,
       CASE WHEN p.r <> 0 THEN (t.r - p.r)::DOUBLE / p.r END AS yoy_growth
FROM t LEFT JOIN t p ON t.state = p.state AND p.year = t.year - 1
