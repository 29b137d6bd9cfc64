"""DuckDB statements of the weather calendar dimensions. Tests compare the jobs with them."""

DATE_DIMENSION = """
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day, dayname(d) AS day_name,
       isodow(d)::INT AS day_of_week, week(d)::INT AS week_of_year
FROM (SELECT DISTINCT local_time::DATE AS d FROM weather_facts)
"""

DAY_PERIOD = """
CASE WHEN hour(local_time) BETWEEN 5 AND 11 THEN 'Morning' WHEN hour(local_time) BETWEEN 12 AND 16 THEN 'Afternoon'
     WHEN hour(local_time) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END
"""

TIME_DIMENSION_USAGE = f"""
SELECT h AS time_key, h AS hour, 0 AS minute, strftime(local_time, '%I')::INT AS hour_12,
       strftime(local_time, '%p') AS am_pm, strftime(local_time, '%-I:%M %p') AS time_label,
       {DAY_PERIOD} AS day_period, coalesce(size, 0) AS fact_rows
FROM (SELECT range::INT AS h, TIMESTAMP '2000-01-01' + to_hours(range) AS local_time FROM range(24))
LEFT JOIN (SELECT hour(local_time)::INT AS h, count(*) AS size FROM weather_facts GROUP BY ALL) USING (h)
"""
