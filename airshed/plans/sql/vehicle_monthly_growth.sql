WITH r AS (SELECT state, year, month, sum(value) AS r FROM vahan GROUP BY state, year, month),
g AS (SELECT *, lag(r) OVER (PARTITION BY state ORDER BY year, month) AS p FROM r)
SELECT state, year, month, r::BIGINT AS registrations, p::BIGINT AS prev_registrations,
       CASE WHEN p <> 0 THEN (r - p)::DOUBLE / p END AS growth FROM g
