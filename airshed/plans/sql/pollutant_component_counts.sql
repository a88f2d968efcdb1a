WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
r AS (SELECT state, list_distinct(list_filter(list_transform(string_split(prominent_pollutants, ','), lambda p: upper(trim(p))), lambda p: p <> '')) AS parts
      FROM a WHERE prominent_pollutants IS NOT NULL AND year(d) >= 2022),
n AS (SELECT * FROM r WHERE len(parts) > 0),
t AS (SELECT state, count(*) AS total FROM n GROUP BY state),
m AS (SELECT state, unnest(parts) AS pollutant FROM n)
SELECT m.state, m.pollutant, count(*)::BIGINT AS mentions, count(*) / max(t.total) AS share
FROM m JOIN t ON m.state IS NOT DISTINCT FROM t.state GROUP BY m.state, m.pollutant
