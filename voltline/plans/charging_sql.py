"""Reference SQL (DuckDB dialect) stating what the silver tables and reports contain.

Each constant is a complete query over the input tables registered as views
under their own names (``poi_snapshots``, ``tz_polygons``).  Tests run them in
DuckDB and compare with the Spark jobs.  Power ratings are rounded half-up
from their shortest decimal text, as Spark's decimal cast does.
"""

SILVER_CTES = """
WITH sites AS (
  SELECT * FROM poi_snapshots WHERE UUID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UUID ORDER BY fetched_at DESC, fetch_id DESC) = 1
), edges AS (
  SELECT z.tzid, z.polygon_id, z.ring_id,
         z.ring[i].lon AS x1, z.ring[i].lat AS y1, z.ring[i + 1].lon AS x2, z.ring[i + 1].lat AS y2
  FROM tz_polygons z, range(1, len(z.ring)) t(i)
), pts AS (
  SELECT DISTINCT AddressInfo.Latitude AS py, AddressInfo.Longitude AS px FROM sites
  WHERE AddressInfo.Latitude IS NOT NULL AND AddressInfo.Longitude IS NOT NULL
), ring_hits AS (
  SELECT py, px, tzid, polygon_id, ring_id FROM pts JOIN edges
    ON ((y1 > py) <> (y2 > py)) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)
  GROUP BY ALL HAVING count(*) % 2 = 1
), poly_hits AS (
  SELECT py, px, tzid, polygon_id FROM ring_hits GROUP BY ALL HAVING count(*) % 2 = 1
), tz AS (
  SELECT py, px, min(tzid) AS tzid FROM poly_hits GROUP BY ALL
), keyed AS (
  SELECT s.*, tz.tzid AS timezone,
         row_number() OVER (ORDER BY s.AddressInfo.ID NULLS FIRST, s.UUID) AS location_id
  FROM sites s LEFT JOIN tz ON s.AddressInfo.Latitude = tz.py AND s.AddressInfo.Longitude = tz.px
), charger_location AS (
  SELECT CAST(location_id AS INTEGER) AS location_id,
    CAST(NULL AS VARCHAR) AS operator_location_id, UUID AS source_location_id,
    'PUBLIC' AS location_type, CAST(NULL AS VARCHAR) AS location_sub_type,
    AddressInfo.AddressLine1 AS name, AddressInfo.Country.ISOCode AS country_code,
    AddressInfo.AddressLine1 || ' ' || AddressInfo.AddressLine2 AS address,
    AddressInfo.Town AS city, AddressInfo.StateOrProvince AS county,
    AddressInfo.Postcode AS postal_code, AddressInfo.Latitude AS latitude,
    AddressInfo.Longitude AS longitude, timezone,
    CASE WHEN StatusType.Title = 'Planned For Future Date' THEN 'PLANNED' ELSE 'ACTIVE' END AS status,
    OperatorInfo.Title AS operator, OperatorInfo.Title AS owning_company, 'SITE_API' AS source,
    TIMESTAMP '2025-01-01 00:00:00' AS created, TIMESTAMP '2025-01-01 00:00:00' AS modified,
    TIMESTAMP '2025-01-01 00:00:00' AS processed,
    CASE WHEN regexp_matches(DatePlanned, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(DatePlanned, 1, 10), '%Y-%m-%d') AS DATE) END AS commissioned,
    CAST(NULL AS DATE) AS decommissioned
  FROM keyed
), points AS (
  SELECT k.ID, k.UUID, k.location_id, k.AddressInfo.Latitude AS latitude,
         k.AddressInfo.Longitude AS longitude, p
  FROM keyed k, range(1, coalesce(k.NumberOfPoints, 1) + 1) t(p)
  WHERE coalesce(k.NumberOfPoints, 1) > 0
), evse_rows AS (
  SELECT *, row_number() OVER (ORDER BY ID, p, UUID) AS evse_id FROM points
), charger_evse AS (
  SELECT CAST(evse_id AS INTEGER) AS evse_id, CAST(location_id AS INTEGER) AS location_id,
    UUID || '-' || CAST(p AS VARCHAR) AS source_evse_id, latitude, longitude,
    TIMESTAMP '2025-01-01 00:00:00' AS created
  FROM evse_rows
), plugs AS (
  SELECT k.UUID, k.Connections AS conns, unnest(k.Connections) AS c,
         generate_subscripts(k.Connections, 1) AS pos
  FROM keyed k WHERE coalesce(k.NumberOfPoints, 1) > 0
), first_plugs AS (
  SELECT UUID, c, len(list_filter(conns, lambda y: y.ID IS NULL OR y.ID < c.ID)) + 1 AS k
  FROM plugs WHERE c.ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UUID, c.ID ORDER BY pos) = 1
), linked AS (
  SELECT f.*, e.evse_id FROM first_plugs f JOIN evse_rows e ON e.UUID = f.UUID AND e.p = 1
  QUALIFY row_number() OVER (PARTITION BY f.c.ID ORDER BY e.evse_id, f.UUID) = 1
), charger_connector AS (
  SELECT c.ID AS connector_id, CAST(evse_id AS INTEGER) AS evse_id,
    UUID || '-' || CAST(k AS VARCHAR) AS source_connector_id,
    c.ConnectionType.Title AS connector_type, c.CurrentType.Title AS power_type,
    TRY_CAST(c.Voltage AS INTEGER) AS voltage, TRY_CAST(c.Amps AS INTEGER) AS amperage,
    CASE WHEN abs(c.PowerKW) < 100000
         THEN TRY_CAST(CAST(CAST(c.PowerKW AS VARCHAR) AS DECIMAL(18, 6)) AS DECIMAL(7, 2)) END
      AS power_kw
  FROM linked
), us_rows AS (
  SELECT cc.*, cl.location_id, cl.county, cl.city, cl.operator
  FROM charger_connector cc
  JOIN charger_evse ce ON cc.evse_id = ce.evse_id
  JOIN charger_location cl ON ce.location_id = cl.location_id
  WHERE cl.country_code = 'US'
)
"""

_CURRENT = """CASE WHEN power_type IN ('AC (Single-Phase)', 'AC (Three-Phase)') THEN 'AC'
     WHEN power_type = 'DC' THEN 'DC' ELSE 'Unknown' END"""

_BAND = """CASE WHEN power_kw <= 7 THEN 'Slow (<= 7 kW)'
     WHEN power_kw <= 22 THEN 'Fast (> 7 kW and <= 22 kW)'
     WHEN power_kw <= 50 THEN 'Rapid (> 22 kW and <= 50 kW)'
     ELSE 'Ultra-Rapid (> 50 kW)' END"""

SILVER_LOCATIONS_SQL = SILVER_CTES + "SELECT * FROM charger_location"

SILVER_EVSES_SQL = SILVER_CTES + """SELECT evse_id, location_id, 'SITE_API' AS source, source_evse_id,
  CAST(NULL AS VARCHAR) AS operator_evse_id, CAST(NULL AS VARCHAR) AS ocpi_evse_id,
  CAST(NULL AS VARCHAR) AS chargepoint_id, CAST(NULL AS VARCHAR) AS manufacturer,
  CAST(NULL AS VARCHAR) AS model, latitude, longitude, created, created AS modified,
  created AS processed, CAST(NULL AS DATE) AS commissioned, CAST(NULL AS DATE) AS decommissioned
FROM charger_evse"""

SILVER_CONNECTORS_SQL = SILVER_CTES + """SELECT connector_id, evse_id, 'SITE_API' AS source,
  source_connector_id, CAST(NULL AS VARCHAR) AS operator_connector_id,
  CAST(NULL AS VARCHAR) AS ocpi_connector_id, connector_type, power_type,
  CAST(NULL AS INTEGER) AS phase, voltage, amperage, power_kw,
  TIMESTAMP '2025-01-01 00:00:00' AS created, TIMESTAMP '2025-01-01 00:00:00' AS modified,
  TIMESTAMP '2025-01-01 00:00:00' AS processed
FROM charger_connector"""

CHARGER_COUNT_BY_STATE_SQL = SILVER_CTES + f"""SELECT county, city, count(*) AS charger_count,
  {_CURRENT} AS charger_type
FROM us_rows GROUP BY ALL"""

CHARGER_COUNT_BY_POWER_DETAILS_SQL = SILVER_CTES + f"""SELECT {_BAND} AS power_category,
  count(*) AS charger_count, county, operator
FROM us_rows GROUP BY {_BAND}, county, operator"""

CHARGER_COUNT_BY_POWER_SQL = SILVER_CTES + f"""SELECT {_BAND} AS power_category,
  count(*) AS charger_count
FROM us_rows GROUP BY ALL"""

STATIONS_COMMISSIONED_OVER_TIME_SQL = SILVER_CTES + """SELECT
  CAST(date_trunc('month', commissioned) AS TIMESTAMP) AS month, count(*) AS charging_stations_count
FROM charger_location WHERE country_code = 'US' AND commissioned IS NOT NULL
GROUP BY ALL ORDER BY month"""

CHARGING_KPIS_SQL = SILVER_CTES + """, kpi AS (
  SELECT count(DISTINCT location_id) AS total_charging_stations,
    sum(CAST(power_kw * 100 AS BIGINT)) AS s, count(power_kw) AS n,
    count(DISTINCT operator) AS unique_operators
  FROM us_rows
)
SELECT total_charging_stations,
  CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.000001
       AS DECIMAL(11, 6)) AS average_connector_power_kw,
  unique_operators
FROM kpi"""

SILVER_PARTITIONED_EXPORT_SQL = SILVER_CTES + """SELECT country_code, count(*) AS locations
FROM charger_location GROUP BY country_code"""
