SELECT * FROM aqi
