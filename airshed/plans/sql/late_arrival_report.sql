WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
x AS (SELECT d, (timezone('UTC', received_at)::DATE - d) AS delay FROM a WHERE d IS NOT NULL)
SELECT year(d)::INTEGER AS year, month(d)::INTEGER AS month, count(*)::BIGINT AS total_rows,
       count(CASE WHEN delay > 2 THEN 1 END)::BIGINT AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM x GROUP BY year(d), month(d)
