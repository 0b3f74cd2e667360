"""Reference SQL (DuckDB dialect) for the jobs in :mod:`voltline.plans.network`.

Queries read the input tables registered as views under their own names.
"""

from voltline.plans.network import OUT_OF_SERVICE, US_STATES

_LATEST = """latest AS (
  SELECT * FROM poi_snapshots
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

_TIMELINE = """recs AS (
  SELECT * FROM poi_snapshots
  QUALIFY row_number() OVER (PARTITION BY ID, fetched_at ORDER BY fetch_id DESC) = 1
)"""

_STATES = ", ".join(f"('{code}', '{name}')" for code, name in US_STATES.items())
_OUT = ", ".join(f"'{title}'" for title in OUT_OF_SERVICE)


def _trim(text: str) -> str:
    return f"nullif(regexp_replace({text}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '')"


ADDRESS_STANDARDIZATION_SQL = f"""WITH {_LATEST}, states(code, name) AS (VALUES {_STATES}), t AS (
  SELECT ID, upper({_trim('AddressInfo.Country.ISOCode')}) AS country_code,
    {_trim('AddressInfo.StateOrProvince')} AS state, {_trim('AddressInfo.Postcode')} AS postcode,
    regexp_replace({_trim('AddressInfo.Town')}, '[\\s\\p{{Z}}]+', ' ', 'g') AS city
  FROM latest
)
SELECT ID, country_code, CASE WHEN country_code = 'US' THEN s.code ELSE state END AS state_code, city,
  CASE WHEN country_code IS DISTINCT FROM 'US' THEN postcode
       WHEN regexp_full_match(postcode, '[0-9]{{5}}(-[0-9]{{4}})?') THEN left(postcode, 5) END AS postal_code
FROM t LEFT JOIN states s ON upper(t.state) IN (s.code, upper(s.name))"""

NETWORK_GROWTH_SQL = """WITH runs AS (SELECT DISTINCT fetched_at AS as_of FROM poi_snapshots), known AS (
  SELECT as_of, p.* FROM runs JOIN poi_snapshots p ON p.fetched_at <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, ID ORDER BY fetched_at DESC, fetch_id DESC) = 1
), plugs AS (
  SELECT as_of, ID, c FROM (
    SELECT as_of, ID, unnest(Connections) AS c, generate_subscripts(Connections, 1) AS pos FROM known)
  WHERE c.ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY as_of, ID, c.ID ORDER BY pos) = 1
), counted AS (
  SELECT as_of, count(*) AS connectors, count(*) FILTER (WHERE c.CurrentType.Title = 'DC') AS dc_connectors
  FROM plugs GROUP BY as_of
)
SELECT as_of, count(*) AS sites, count(*) FILTER (WHERE StatusType.IsOperational) AS operational_sites,
  count(DISTINCT OperatorInfo.ID) AS operators, coalesce(any_value(connectors), 0) AS connectors,
  coalesce(any_value(dc_connectors), 0) AS dc_connectors
FROM known LEFT JOIN counted USING (as_of) GROUP BY as_of"""

OPERATOR_AVAILABILITY_MONTHLY_SQL = f"""WITH {_TIMELINE}, spans AS (
  SELECT ID, OperatorInfo.ID AS operator_id, StatusType.IsOperational AS up, StatusType.Title AS title,
    fetched_at AS since, coalesce(lead(fetched_at) OVER (PARTITION BY ID ORDER BY fetched_at),
                                  (SELECT max(fetched_at) FROM poi_snapshots)) AS until
  FROM recs
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(since)), max(until), INTERVAL 1 MONTH)) AS month FROM spans
), parts AS (
  SELECT ID, operator_id, up, month,
    epoch_us(least(until, month + INTERVAL 1 MONTH)) - epoch_us(greatest(since, month)) AS us
  FROM spans JOIN months ON since < month + INTERVAL 1 MONTH AND until > month
  WHERE since < until AND (title IS NULL OR title NOT IN ({_OUT}))
), hours AS (
  SELECT operator_id, CAST(month AS DATE) AS month, count(DISTINCT ID) AS sites,
    coalesce(sum(us) FILTER (WHERE up), 0) / 3.6e9 AS up_hours,
    coalesce(sum(us) FILTER (WHERE NOT up), 0) / 3.6e9 AS down_hours,
    coalesce(sum(us) FILTER (WHERE up IS NULL), 0) / 3.6e9 AS unknown_hours
  FROM parts GROUP BY ALL
)
SELECT *, up_hours / nullif(up_hours + down_hours, 0) AS availability FROM hours"""

CONNECTOR_UPTIME_DAILY_SQL = """WITH events AS (
  SELECT DISTINCT ON (checkin_id) * FROM checkins WHERE connection_id IS NOT NULL AND created_at IS NOT NULL
), days AS (
  SELECT connection_id, CAST(created_at AS DATE) AS day, count(*) AS checkins,
    count(*) FILTER (WHERE is_positive) AS positive, count(*) FILTER (WHERE NOT is_positive) AS negative
  FROM events GROUP BY ALL
), plugs AS (
  SELECT c.ID AS connection_id, c.StatusType.Title AS status, fetched_at, fetch_id, ID, pos FROM (
    SELECT ID, fetched_at, fetch_id, unnest(Connections) AS c, generate_subscripts(Connections, 1) AS pos
    FROM poi_snapshots)
)
SELECT d.connection_id, d.day, checkins, positive, negative,
  negative / nullif(positive + negative, 0) AS failure_share, p.status AS plug_status,
  p.fetched_at AS snapshot_fetched_at
FROM days d LEFT JOIN plugs p ON p.connection_id = d.connection_id AND p.fetched_at < d.day + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY d.connection_id, d.day
                           ORDER BY p.fetched_at DESC NULLS LAST, p.fetch_id DESC, p.ID, p.pos) = 1"""

OPERATOR_COVERAGE_GAPS_SQL = f"""WITH {_LATEST}, v AS (
  SELECT ID, AddressInfo.Latitude AS lat, AddressInfo.Longitude AS lon, AddressInfo.StateOrProvince AS state,
    OperatorInfo.ID AS operator, len(list_filter(coalesce(Connections, []), lambda c:
      coalesce(c.CurrentType.Title = 'DC' AND c.PowerKW >= 50, false))) > 0 AS fast
  FROM latest
), s AS (
  SELECT *, CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon FROM v
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
), reached AS (
  SELECT DISTINCT s.cell_lat, s.cell_lon FROM s JOIN s AS f ON f.fast AND f.lat BETWEEN s.lat - 1 AND s.lat + 1
  WHERE 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(f.lat - s.lat) / 2), 2)
    + cos(radians(s.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - s.lon) / 2), 2)))) <= 50
)
SELECT state, cell_lat, cell_lon, count(*) AS sites, count(DISTINCT operator) AS operators
FROM s ANTI JOIN reached USING (cell_lat, cell_lon) GROUP BY ALL"""

SILVER_EVSE_HISTORY_SQL = """WITH recs AS (
  SELECT UUID, fetched_at, coalesce(NumberOfPoints, 1) AS n FROM poi_snapshots WHERE UUID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UUID, fetched_at ORDER BY fetch_id DESC, ID DESC) = 1
), seq AS (
  SELECT *, row_number() OVER w AS i, lead(fetched_at) OVER w AS next_at FROM recs
  WINDOW w AS (PARTITION BY UUID ORDER BY fetched_at)
), held AS (
  SELECT UUID, i, fetched_at, next_at, unnest(range(1, n + 1)) AS point_no FROM seq WHERE n > 0
), islands AS (
  SELECT *, i - row_number() OVER (PARTITION BY UUID, point_no ORDER BY i) AS island FROM held
)
SELECT UUID, point_no, UUID || '-' || point_no AS source_evse_id, min(fetched_at) AS valid_from,
  arg_max(struct_pack(t := next_at), i).t AS valid_to, arg_max(struct_pack(t := next_at), i).t IS NULL AS is_current
FROM islands GROUP BY UUID, point_no, island"""
