"""DuckDB statements of the air-quality star, without its hash keys. Tests compare the jobs with them."""

from skyledger.plans.air.events_sql import EVENTS, READINGS, utc_date

DISTINCT_LOCATIONS = f"SELECT DISTINCT city, latitude, longitude FROM ({EVENTS}) WHERE latitude + longitude IS NOT NULL"

DISTINCT_SOURCES = f"SELECT DISTINCT source FROM ({EVENTS}) WHERE source IS NOT NULL"

DATE_DIMENSION = f"""
SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year, quarter(date)::INT AS quarter,
       month(date)::INT AS month, monthname(date) AS month_name, day(date)::INT AS day,
       (dayofweek(date) + 1)::INT AS day_of_week, dayname(date) AS day_name
FROM (SELECT DISTINCT {utc_date("timestamp_utc")} AS date FROM ({EVENTS}))
"""

STAR_READINGS = f"SELECT *, strftime({utc_date('timestamp_utc')}, '%Y%m%d')::INT AS date_key FROM ({READINGS})"
