"""Reference SQL (DuckDB dialect): the location table after applying every run in order.

Applying runs one by one with "replace only when later" is equivalent to: the
applied record of a UUID is its record with the greatest fetched_at (the first
such run on ties); ``created`` is the fetch time of its first run; ids follow
(first run, AddressInfo.ID in that run, UUID).
"""

SILVER_UPSERT_BATCHES_SQL = """WITH recs AS (
  SELECT DISTINCT ON (UUID, fetch_id) * FROM poi_snapshots WHERE UUID IS NOT NULL
), firsts AS (
  SELECT UUID, fetch_id AS first_fetch, fetched_at AS created, AddressInfo.ID AS first_address
  FROM recs QUALIFY row_number() OVER (PARTITION BY UUID ORDER BY fetch_id) = 1
), applied AS (
  SELECT * FROM recs
  QUALIFY row_number() OVER (PARTITION BY UUID ORDER BY fetched_at DESC, fetch_id ASC) = 1
), ids AS (
  SELECT UUID, created,
    row_number() OVER (ORDER BY first_fetch, first_address NULLS FIRST, UUID) AS location_id
  FROM firsts
), edges AS (
  SELECT z.tzid, z.polygon_id, z.ring_id,
         z.ring[i].lon AS x1, z.ring[i].lat AS y1, z.ring[i + 1].lon AS x2, z.ring[i + 1].lat AS y2
  FROM tz_polygons z, range(1, len(z.ring)) t(i)
), pts AS (
  SELECT DISTINCT AddressInfo.Latitude AS py, AddressInfo.Longitude AS px FROM applied
  WHERE AddressInfo.Latitude IS NOT NULL AND AddressInfo.Longitude IS NOT NULL
), ring_hits AS (
  SELECT py, px, tzid, polygon_id, ring_id FROM pts JOIN edges
    ON ((y1 > py) <> (y2 > py)) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)
  GROUP BY ALL HAVING count(*) % 2 = 1
), poly_hits AS (
  SELECT py, px, tzid, polygon_id FROM ring_hits GROUP BY ALL HAVING count(*) % 2 = 1
), tz AS (
  SELECT py, px, min(tzid) AS tzid FROM poly_hits GROUP BY ALL
)
SELECT CAST(ids.location_id AS INTEGER) AS location_id,
  CAST(NULL AS VARCHAR) AS operator_location_id, a.UUID AS source_location_id,
  'PUBLIC' AS location_type, CAST(NULL AS VARCHAR) AS location_sub_type,
  a.AddressInfo.AddressLine1 AS name, a.AddressInfo.Country.ISOCode AS country_code,
  a.AddressInfo.AddressLine1 || ' ' || a.AddressInfo.AddressLine2 AS address,
  a.AddressInfo.Town AS city, a.AddressInfo.StateOrProvince AS county,
  a.AddressInfo.Postcode AS postal_code, a.AddressInfo.Latitude AS latitude,
  a.AddressInfo.Longitude AS longitude, tz.tzid AS timezone,
  CASE WHEN a.StatusType.Title = 'Planned For Future Date' THEN 'PLANNED' ELSE 'ACTIVE' END AS status,
  a.OperatorInfo.Title AS operator, a.OperatorInfo.Title AS owning_company, 'SITE_API' AS source,
  ids.created AS created, a.fetched_at AS modified, a.fetched_at AS processed,
  CASE WHEN regexp_matches(a.DatePlanned, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(substr(a.DatePlanned, 1, 10), '%Y-%m-%d') AS DATE) END AS commissioned,
  CAST(NULL AS DATE) AS decommissioned
FROM applied a JOIN ids USING (UUID)
LEFT JOIN tz ON a.AddressInfo.Latitude = tz.py AND a.AddressInfo.Longitude = tz.px"""

SILVER_RESTART_AFTER_STOP_SQL = SILVER_UPSERT_BATCHES_SQL
