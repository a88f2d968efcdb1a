WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
l AS (SELECT area, year(d) AS y, month(d) AS m, median(aqi_value) AS v FROM a
      WHERE area IS NOT NULL AND aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
p AS (SELECT area, count(*) AS pairs, median((q.v - l.v) / (q.y - l.y)) AS slope, sum(sign(q.v - l.v)) AS s
      FROM l JOIN l AS q USING (area, m) WHERE q.y > l.y GROUP BY area),
t AS (SELECT area, m, v, count(*) AS t FROM l GROUP BY ALL),
n AS (SELECT area, m, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties FROM t GROUP BY ALL),
var AS (SELECT area, sum(n * (n - 1) * (2 * n + 5) - ties) / 18 AS v FROM n GROUP BY area),
z AS (SELECT area, pairs, slope, CASE WHEN s > 0 THEN (s - 1) / sqrt(v) WHEN s < 0 THEN (s + 1) / sqrt(v) ELSE 0 END AS z FROM p JOIN var USING (area))
SELECT *, CASE WHEN z > 1.96 THEN 'Worsening' WHEN z < -1.96 THEN 'Improving' ELSE 'No clear trend' END AS trend FROM z
