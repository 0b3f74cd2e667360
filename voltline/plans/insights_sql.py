"""Reference SQL (DuckDB dialect) for the reports in :mod:`voltline.plans.insights`."""

from voltline.plans.charging_sql import SILVER_CTES

_ALL_ROWS = """, all_rows AS (
  SELECT cc.*, cl.location_id, cl.country_code, cl.county, cl.city
  FROM charger_connector cc
  JOIN charger_evse ce ON cc.evse_id = ce.evse_id
  JOIN charger_location cl ON ce.location_id = cl.location_id
), per_loc AS (
  SELECT cl.location_id, cl.timezone, CAST(count(cc.connector_id) AS BIGINT) AS connectors
  FROM charger_location cl
  LEFT JOIN charger_evse ce ON ce.location_id = cl.location_id
  LEFT JOIN charger_connector cc ON cc.evse_id = ce.evse_id
  WHERE cl.country_code = 'US'
  GROUP BY cl.location_id, cl.timezone
)
"""

OPERATOR_SHARE_BY_STATE_SQL = SILVER_CTES + _ALL_ROWS + """, c AS (
  SELECT county, operator, count(*) AS connectors FROM us_rows GROUP BY ALL
)
SELECT county, operator, connectors,
  connectors / sum(connectors) OVER (PARTITION BY county) AS share
FROM c"""

TOP_OPERATORS_BY_STATE_SQL = SILVER_CTES + _ALL_ROWS + """, c AS (
  SELECT county, operator, count(*) AS connectors FROM us_rows
  WHERE operator IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY county ORDER BY connectors DESC, operator) AS rank
  FROM c
)
SELECT county, CAST(rank AS INTEGER) AS rank, operator, connectors FROM r WHERE rank <= 3"""

COUNTS_ROLLUP_SQL = SILVER_CTES + _ALL_ROWS + """SELECT country_code, county, city,
  CAST(3 - (grouping(country_code) + grouping(county) + grouping(city)) AS INTEGER) AS level,
  count(*) AS connectors
FROM all_rows GROUP BY ROLLUP (country_code, county, city)"""

CURRENT_TYPE_PIVOT_SQL = SILVER_CTES + _ALL_ROWS + """, t AS (
  SELECT county, CASE WHEN power_type IN ('AC (Single-Phase)', 'AC (Three-Phase)') THEN 'AC'
                      WHEN power_type = 'DC' THEN 'DC' ELSE 'Unknown' END AS ty
  FROM us_rows
)
SELECT county, count(*) FILTER (WHERE ty = 'AC') AS ac, count(*) FILTER (WHERE ty = 'DC') AS dc,
  count(*) FILTER (WHERE ty = 'Unknown') AS unknown, count(*) AS total
FROM t GROUP BY county"""

CUMULATIVE_STATIONS_BY_MONTH_SQL = SILVER_CTES + _ALL_ROWS + """, m AS (
  SELECT CAST(date_trunc('month', commissioned) AS TIMESTAMP) AS month,
    count(*) AS charging_stations_count
  FROM charger_location WHERE country_code = 'US' AND commissioned IS NOT NULL GROUP BY ALL
)
SELECT month, charging_stations_count,
  CAST(sum(charging_stations_count) OVER (ORDER BY month) AS BIGINT) AS cumulative_count
FROM m ORDER BY month"""

COMMISSIONED_YOY_BY_STATE_SQL = SILVER_CTES + _ALL_ROWS + """, y AS (
  SELECT county, CAST(year(commissioned) AS INTEGER) AS year, count(*) AS stations
  FROM charger_location WHERE country_code = 'US' AND commissioned IS NOT NULL GROUP BY ALL
)
SELECT a.county, a.year, a.stations, coalesce(b.stations, 0) AS prev_year_stations,
  a.stations - coalesce(b.stations, 0) AS change
FROM y a LEFT JOIN y b ON a.county IS NOT DISTINCT FROM b.county AND b.year = a.year - 1"""

POWER_STATS_BY_CONNECTOR_TYPE_SQL = SILVER_CTES + _ALL_ROWS + """SELECT connector_type,
  count(*) AS connectors, count(power_kw) AS with_power,
  min(CAST(power_kw AS DOUBLE)) AS min_kw, max(CAST(power_kw AS DOUBLE)) AS max_kw,
  avg(CAST(power_kw AS DOUBLE)) AS avg_kw, stddev_samp(CAST(power_kw AS DOUBLE)) AS stddev_kw
FROM charger_connector GROUP BY connector_type"""

POWER_CAPACITY_BY_STATE_SQL = SILVER_CTES + _ALL_ROWS + """SELECT county, count(*) AS connectors,
  count(power_kw) AS rated, CAST(sum(power_kw) AS DECIMAL(17, 2)) AS installed_kw
FROM us_rows GROUP BY county"""

CONNECTORS_PER_SITE_HISTOGRAM_SQL = SILVER_CTES + _ALL_ROWS + """SELECT connectors,
  count(*) AS locations
FROM per_loc GROUP BY connectors"""

SITES_BY_TIMEZONE_SQL = SILVER_CTES + _ALL_ROWS + """SELECT timezone, count(*) AS locations,
  CAST(sum(connectors) AS BIGINT) AS connectors
FROM per_loc GROUP BY timezone"""
