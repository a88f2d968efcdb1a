WITH f AS (SELECT state, year, fuel, coalesce(sum(value), 0) AS reg FROM vahan GROUP BY state, year, fuel)
SELECT state, year, fuel, reg::BIGINT AS registrations,
       CASE WHEN sum(reg) OVER (PARTITION BY state, year) <> 0 THEN reg::DOUBLE / sum(reg) OVER (PARTITION BY state, year) END AS share FROM f
