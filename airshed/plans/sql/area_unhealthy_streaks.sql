WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
dd AS (SELECT area, d, avg(aqi_value) AS day_mean, max(aqi_value) AS day_max, sum(aqi_value) AS s, count(*) AS c FROM a
       WHERE area IS NOT NULL AND aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY area, d),
b AS (SELECT *, (d - DATE '1970-01-01') - row_number() OVER (PARTITION BY area ORDER BY d) AS grp FROM dd WHERE day_mean >= 201),
e AS (SELECT area, min(d) AS episode_start, max(d) AS episode_end, count(*)::INTEGER AS days, max(day_max) AS peak_aqi, avg(day_mean) AS mean_aqi
      FROM b GROUP BY area, grp),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY days DESC, episode_start) AS rn, sum(days) OVER (PARTITION BY area) AS bad FROM e)
SELECT area, days AS longest_streak_days, episode_start AS streak_start, episode_end AS streak_end, bad::BIGINT AS bad_days FROM r WHERE rn = 1
