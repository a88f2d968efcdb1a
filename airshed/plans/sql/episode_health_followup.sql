WITH a AS (SELECT state, aqi_value, CASE WHEN regexp_full_match(trim(date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '%d-%m-%Y')::DATE
            WHEN regexp_full_match(trim(date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '%Y-%m-%d')::DATE END AS d FROM aqi),
days AS (SELECT state, d, avg(aqi_value) AS mean FROM a WHERE state IS NOT NULL AND d IS NOT NULL GROUP BY ALL HAVING avg(aqi_value) >= 201),
runs AS (SELECT *, (d - DATE '1970-01-01') - row_number() OVER (PARTITION BY state ORDER BY d) AS run FROM days),
e AS (SELECT state, min(d) AS episode_start, max(d) AS episode_end, count(*)::INTEGER AS days, avg(mean) AS mean_aqi FROM runs GROUP BY state, run),
r AS (SELECT state, coalesce(cases, 0) AS cases, CASE WHEN regexp_full_match(trim(outbreak_starting_date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(outbreak_starting_date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '%d-%m-%Y')::DATE
            WHEN regexp_full_match(trim(outbreak_starting_date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(outbreak_starting_date, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '%Y-%m-%d')::DATE END AS d FROM idsp
      WHERE disease_illness_name IN ('Chickenpox', 'Fever with Rash', 'Measles', 'Acute Diarrheal Disease'))
SELECT e.*, coalesce(sum(CASE WHEN r.d < episode_start THEN cases END), 0)::BIGINT AS cases_before,
       coalesce(sum(CASE WHEN r.d >= episode_start THEN cases END), 0)::BIGINT AS cases_after
FROM e LEFT JOIN r ON r.state = e.state AND r.d BETWEEN episode_start - 14 AND episode_start + 13 GROUP BY ALL
