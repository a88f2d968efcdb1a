WITH t AS (SELECT state, year, rto, coalesce(sum(value), 0) AS reg FROM vahan GROUP BY state, year, rto),
k AS (SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY reg DESC, rto ASC) AS rk FROM t)
SELECT state, year, rto, reg::BIGINT AS registrations, rk::INTEGER AS rank FROM k WHERE rk <= 5
