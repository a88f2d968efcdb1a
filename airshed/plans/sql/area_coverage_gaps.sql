WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
u AS (SELECT DISTINCT area, d FROM a WHERE area IS NOT NULL AND d IS NOT NULL),
l AS (SELECT *, d - lag(d) OVER (PARTITION BY area ORDER BY d) - 1 AS gap FROM u)
SELECT area, min(d) AS first_date, max(d) AS last_date, count(*)::BIGINT AS days_reported,
       (max(d) - min(d) + 1)::INTEGER AS span_days, ((max(d) - min(d) + 1) - count(*))::BIGINT AS missing_days,
       coalesce(max(gap), 0)::INTEGER AS longest_gap_days FROM l GROUP BY area
