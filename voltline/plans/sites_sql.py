"""Reference SQL (DuckDB dialect) for the site analytics in :mod:`voltline.plans.sites`.

Queries read the input tables registered as views under their own names.
"""

_LATEST = """latest AS (
  SELECT * FROM poi_snapshots
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

_UNIQUE_PLUGS = """plugs AS (
  SELECT ID, unnest(Connections) AS c, generate_subscripts(Connections, 1) AS pos FROM latest
), uplugs AS (
  SELECT * FROM plugs WHERE c.ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ID, c.ID ORDER BY pos) = 1
)"""

_DISTINCT = """recs AS (
  SELECT DISTINCT ON (ID, fetch_id) * FROM poi_snapshots
)"""

LATEST_SITE_STATE_SQL = f"""WITH {_LATEST}
SELECT ID, UUID, fetch_id, fetched_at, OperatorInfo.ID AS operator_id,
  StatusType.Title AS status, NumberOfPoints AS number_of_points,
  CAST(coalesce(len(Connections), 0) AS INTEGER) AS n_connections
FROM latest"""

CHARGER_DENSITY_GRID_SQL = f"""WITH {_LATEST}, v AS (
  SELECT ID, AddressInfo.Latitude AS lat, AddressInfo.Longitude AS lon, Connections FROM latest
  WHERE AddressInfo.Latitude IS NOT NULL AND AddressInfo.Longitude IS NOT NULL
    AND AddressInfo.Latitude BETWEEN -90 AND 90 AND AddressInfo.Longitude BETWEEN -180 AND 180
    AND NOT (AddressInfo.Latitude = 0 AND AddressInfo.Longitude = 0)
), {_UNIQUE_PLUGS}, ps AS (
  SELECT ID, count(*) AS n, count(*) FILTER (WHERE c.CurrentType.Title = 'DC') AS dc,
         max(c.PowerKW) AS mx
  FROM uplugs GROUP BY ID
)
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
  count(*) AS sites, CAST(coalesce(sum(n), 0) AS BIGINT) AS connectors,
  CAST(coalesce(sum(dc), 0) AS BIGINT) AS dc_connectors, max(mx) AS max_power_kw
FROM v LEFT JOIN ps USING (ID) GROUP BY ALL"""

CONNECTORS_BY_TYPE_SQL = f"""WITH {_LATEST}, {_UNIQUE_PLUGS}, cnt AS (
  SELECT c.ConnectionTypeID AS connection_type_id, count(*) AS connectors,
    count(DISTINCT ID) AS sites, count(*) FILTER (WHERE c.CurrentType.Title = 'DC') AS dc_connectors
  FROM uplugs GROUP BY 1
)
SELECT cnt.connection_type_id, regexp_replace(ct.title, '^\\s+|\\s+$', '', 'g') AS title,
  ct.is_discontinued, connectors, sites, dc_connectors
FROM cnt LEFT JOIN connection_types ct ON cnt.connection_type_id = ct.connection_type_id"""

OPERATOR_SITE_COUNTS_SQL = f"""WITH {_LATEST}, {_UNIQUE_PLUGS},
pc AS (SELECT ID, count(*) AS n FROM uplugs GROUP BY ID),
cnt AS (
  SELECT l.OperatorInfo.ID AS operator_id, count(*) AS sites,
    CAST(coalesce(sum(pc.n), 0) AS BIGINT) AS connectors
  FROM latest l LEFT JOIN pc USING (ID) GROUP BY 1
)
SELECT cnt.operator_id, regexp_replace(o.title, '^\\s+|\\s+$', '', 'g') AS register_title,
  o.operator_id IS NOT NULL AS in_register, sites, connectors
FROM cnt LEFT JOIN operators o ON cnt.operator_id = o.operator_id"""

OPERATOR_TITLE_DUPLICATES_SQL = """WITH k AS (
  SELECT lower(regexp_replace(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
           AS title_key, operator_id
  FROM operators
)
SELECT title_key, list_sort(list(DISTINCT operator_id)) AS operator_ids,
  count(DISTINCT operator_id) AS n
FROM k GROUP BY 1 HAVING count(DISTINCT operator_id) >= 2"""

SITES_WITHOUT_CONNECTORS_SQL = f"""WITH {_LATEST}
SELECT ID, UUID,
  CASE WHEN Connections IS NULL THEN 'null' WHEN len(Connections) = 0 THEN 'empty'
       ELSE 'no_ids' END AS reason
FROM latest
WHERE Connections IS NULL OR len(list_filter(Connections, lambda x: x.ID IS NOT NULL)) = 0"""

USAGE_TYPE_MIX_SQL = f"""WITH {_LATEST}, c AS (
  SELECT AddressInfo.StateOrProvince AS state, UsageType.Title AS usage_type, count(*) AS sites
  FROM latest WHERE AddressInfo.Country.ISOCode = 'US' GROUP BY ALL
)
SELECT state, usage_type, sites, sites / sum(sites) OVER (PARTITION BY state) AS share FROM c"""

LATE_LANDING_REPORT_SQL = """WITH runs AS (
  SELECT fetch_id, max(fetched_at) AS fetched_at FROM poi_snapshots GROUP BY 1
)
SELECT fetch_id, fetched_at,
  coalesce(max(fetched_at) OVER (ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           > fetched_at, false) AS landed_late,
  row_number() OVER (ORDER BY fetched_at, fetch_id) AS fetch_rank
FROM runs"""

REPEATED_ROWS_REPORT_SQL = """SELECT fetch_id, max(fetched_at) AS fetched_at, count(*) AS rows,
  count(DISTINCT t) AS distinct_rows, count(DISTINCT ID) AS distinct_sites
FROM poi_snapshots t GROUP BY fetch_id"""

SNAPSHOT_VALIDATION_SQL = f"""WITH {_DISTINCT}, r AS (
  SELECT *, AddressInfo.Latitude AS lat, AddressInfo.Longitude AS lon FROM recs
)
SELECT ID, fetch_id, 'uuid_null' AS rule FROM r WHERE UUID IS NULL
UNION ALL SELECT ID, fetch_id, 'coord_missing' FROM r WHERE lat IS NULL OR lon IS NULL
UNION ALL SELECT ID, fetch_id, 'coord_range' FROM r
  WHERE lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
UNION ALL SELECT ID, fetch_id, 'coord_zero' FROM r WHERE lat = 0 AND lon = 0
UNION ALL SELECT ID, fetch_id, 'points_negative' FROM r WHERE NumberOfPoints < 0
UNION ALL SELECT ID, fetch_id, 'date_planned_invalid' FROM r
  WHERE DatePlanned IS NOT NULL AND NOT coalesce(
    regexp_full_match(DatePlanned,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])?)?')
    AND try_strptime(substr(DatePlanned, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
UNION ALL SELECT ID, fetch_id, 'power_range' FROM r
  WHERE len(list_filter(Connections, lambda x: x.PowerKW < 0 OR x.PowerKW >= 100000)) > 0
UNION ALL SELECT ID, fetch_id, 'connection_id_null' FROM r
  WHERE len(list_filter(Connections, lambda x: x.ID IS NULL)) > 0"""

STATUS_TRANSITIONS_SQL = f"""WITH {_DISTINCT}, h AS (
  SELECT ID, StatusType.Title AS s, lag(StatusType.Title) OVER w AS ps, row_number() OVER w AS seq
  FROM recs WINDOW w AS (PARTITION BY ID ORDER BY fetched_at, fetch_id)
)
SELECT ps AS from_status, s AS to_status, count(*) AS transitions, count(DISTINCT ID) AS sites
FROM h WHERE seq > 1 AND s IS DISTINCT FROM ps GROUP BY ALL"""

OPERATOR_CHANGES_SQL = f"""WITH {_DISTINCT}, h AS (
  SELECT ID, fetched_at, OperatorInfo.ID AS op, lag(OperatorInfo.ID) OVER w AS prev,
    row_number() OVER w AS seq,
    first_value(OperatorInfo.ID) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
      AS first_op,
    last_value(OperatorInfo.ID) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
      AS last_op
  FROM recs WINDOW w AS (PARTITION BY ID ORDER BY fetched_at, fetch_id)
)
SELECT ID, any_value(first_op) AS first_operator_id, any_value(last_op) AS last_operator_id,
  count(*) FILTER (WHERE seq > 1 AND op IS DISTINCT FROM prev) AS changes,
  max(fetched_at) FILTER (WHERE seq > 1 AND op IS DISTINCT FROM prev) AS last_change_at
FROM h GROUP BY ID
HAVING count(*) FILTER (WHERE seq > 1 AND op IS DISTINCT FROM prev) > 0"""

LOCATION_CHANGE_LOG_SQL = f"""WITH {_DISTINCT}, r AS (
  SELECT ID, fetch_id, fetched_at, CAST(OperatorInfo.ID AS VARCHAR) AS operator_id,
    StatusType.Title AS status, CAST(NumberOfPoints AS VARCHAR) AS number_of_points,
    CAST(coalesce(len(Connections), 0) AS VARCHAR) AS n_connections
  FROM recs
), h AS (
  SELECT *, row_number() OVER w AS seq, lag(operator_id) OVER w AS p1, lag(status) OVER w AS p2,
    lag(number_of_points) OVER w AS p3, lag(n_connections) OVER w AS p4
  FROM r WINDOW w AS (PARTITION BY ID ORDER BY fetched_at, fetch_id)
)
SELECT ID, fetched_at AS changed_at, 'operator_id' AS field, p1 AS old_value, operator_id AS new_value
  FROM h WHERE seq > 1 AND operator_id IS DISTINCT FROM p1
UNION ALL SELECT ID, fetched_at, 'status', p2, status FROM h WHERE seq > 1 AND status IS DISTINCT FROM p2
UNION ALL SELECT ID, fetched_at, 'number_of_points', p3, number_of_points FROM h
  WHERE seq > 1 AND number_of_points IS DISTINCT FROM p3
UNION ALL SELECT ID, fetched_at, 'n_connections', p4, n_connections FROM h
  WHERE seq > 1 AND n_connections IS DISTINCT FROM p4"""

CONNECTOR_CHANGES_SQL = f"""WITH {_DISTINCT}, s AS (
  SELECT ID, fetch_id, fetched_at, row_number() OVER w AS seq, lag(fetch_id) OVER w AS prev_fetch
  FROM recs WINDOW w AS (PARTITION BY ID ORDER BY fetched_at, fetch_id)
), p AS (
  SELECT ID, fetch_id, unnest(Connections) AS c, generate_subscripts(Connections, 1) AS pos FROM recs
), up AS (
  SELECT ID, fetch_id, c.ID AS cid, c.PowerKW AS kw FROM p WHERE c.ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ID, fetch_id, c.ID ORDER BY pos) = 1
), pairs AS (SELECT * FROM s WHERE seq > 1),
newp AS (SELECT pairs.ID, pairs.fetch_id AS f, pairs.fetched_at, up.cid, up.kw
         FROM pairs JOIN up ON up.ID = pairs.ID AND up.fetch_id = pairs.fetch_id),
oldp AS (SELECT pairs.ID, pairs.fetch_id AS f, pairs.fetched_at, up.cid, up.kw
         FROM pairs JOIN up ON up.ID = pairs.ID AND up.fetch_id = pairs.prev_fetch)
SELECT coalesce(n.ID, o.ID) AS ID, coalesce(n.fetched_at, o.fetched_at) AS changed_at,
  coalesce(n.cid, o.cid) AS connection_id,
  CASE WHEN o.cid IS NULL THEN 'added' WHEN n.cid IS NULL THEN 'removed' ELSE 'rerated' END AS change,
  o.kw AS old_power_kw, n.kw AS new_power_kw
FROM newp n FULL OUTER JOIN oldp o ON n.ID = o.ID AND n.f = o.f AND n.cid = o.cid
WHERE o.cid IS NULL OR n.cid IS NULL OR n.kw IS DISTINCT FROM o.kw"""

SCD2_LOCATION_HISTORY_SQL = f"""WITH {_DISTINCT}, r AS (
  SELECT ID, fetch_id, fetched_at, OperatorInfo.ID AS operator_id, StatusType.Title AS status,
    NumberOfPoints AS number_of_points, AddressInfo.AddressLine1 AS address_line1,
    AddressInfo.Latitude AS latitude, AddressInfo.Longitude AS longitude
  FROM recs
), h AS (
  SELECT *, row_number() OVER w AS seq, lag(operator_id) OVER w AS p1, lag(status) OVER w AS p2,
    lag(number_of_points) OVER w AS p3, lag(address_line1) OVER w AS p4,
    lag(latitude) OVER w AS p5, lag(longitude) OVER w AS p6
  FROM r WINDOW w AS (PARTITION BY ID ORDER BY fetched_at, fetch_id)
), v AS (
  SELECT * FROM h WHERE seq = 1 OR operator_id IS DISTINCT FROM p1 OR status IS DISTINCT FROM p2
    OR number_of_points IS DISTINCT FROM p3 OR address_line1 IS DISTINCT FROM p4
    OR latitude IS DISTINCT FROM p5 OR longitude IS DISTINCT FROM p6
), t AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY ID ORDER BY fetched_at, fetch_id) AS valid_to FROM v
)
SELECT ID, fetched_at AS valid_from, valid_to, valid_to IS NULL AS is_current, operator_id, status,
  number_of_points, address_line1, latitude, longitude
FROM t"""

RUN_DELTA_SUMMARY_SQL = """WITH recs AS (
  SELECT DISTINCT ON (ID, fetch_id) * FROM poi_snapshots WHERE UUID IS NOT NULL
), v AS (
  SELECT UUID, fetch_id, fetched_at,
    struct_pack(ID := ID, UUID := UUID, DataProviderID := DataProviderID,
      OperatorInfo := OperatorInfo, UsageType := UsageType, UsageCost := UsageCost,
      AddressInfo := AddressInfo, Connections := Connections, NumberOfPoints := NumberOfPoints,
      GeneralComments := GeneralComments, DatePlanned := DatePlanned,
      DateLastConfirmed := DateLastConfirmed, StatusType := StatusType,
      DateLastStatusUpdate := DateLastStatusUpdate, DateCreated := DateCreated,
      IsRecentlyVerified := IsRecentlyVerified) AS val
  FROM recs
), s AS (
  SELECT *, arg_max(struct_pack(at := fetched_at, v := val), struct_pack(a := fetched_at, b := fetch_id))
    OVER (PARTITION BY UUID ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM v
), o AS (
  SELECT fetch_id,
    CASE WHEN st IS NULL THEN 'inserted' WHEN st.at > fetched_at THEN 'stale'
         WHEN st.v IS DISTINCT FROM val THEN 'updated' ELSE 'unchanged' END AS outcome
  FROM s
)
SELECT fetch_id, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
  count(*) FILTER (WHERE outcome = 'updated') AS updated,
  count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged,
  count(*) FILTER (WHERE outcome = 'stale') AS stale
FROM o GROUP BY fetch_id"""

SURROGATE_KEY_SQL = """WITH l AS (
  SELECT UUID, AddressInfo.ID AS address_id FROM poi_snapshots WHERE UUID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UUID ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT UUID, address_id, row_number() OVER (ORDER BY address_id NULLS FIRST, UUID) AS location_id
FROM l"""

TIMEZONE_LOOKUP_SQL = """WITH edges AS (
  SELECT z.tzid, z.polygon_id, z.ring_id,
         z.ring[i].lon AS x1, z.ring[i].lat AS y1, z.ring[i + 1].lon AS x2, z.ring[i + 1].lat AS y2
  FROM tz_polygons z, range(1, len(z.ring)) t(i)
), pts AS (
  SELECT DISTINCT AddressInfo.Latitude AS py, AddressInfo.Longitude AS px FROM poi_snapshots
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
SELECT pts.py AS latitude, pts.px AS longitude, tz.tzid FROM pts LEFT JOIN tz USING (py, px)"""

MERGE_UPSERT_SQL = """WITH v AS (
  SELECT ID, UUID, OperatorInfo.ID AS operator_id, StatusType.Title AS status,
    NumberOfPoints AS number_of_points, fetched_at, fetch_id,
    fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS is_target
  FROM poi_snapshots
), t AS (
  SELECT * FROM v WHERE is_target
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY fetched_at DESC, fetch_id DESC) = 1
), s AS (
  SELECT * FROM v WHERE NOT is_target
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT CASE WHEN s.ID IS NOT NULL THEN s.ID ELSE t.ID END AS ID,
  CASE WHEN s.ID IS NOT NULL THEN s.UUID ELSE t.UUID END AS UUID,
  CASE WHEN s.ID IS NOT NULL THEN s.operator_id ELSE t.operator_id END AS operator_id,
  CASE WHEN s.ID IS NOT NULL THEN s.status ELSE t.status END AS status,
  CASE WHEN s.ID IS NOT NULL THEN s.number_of_points ELSE t.number_of_points END AS number_of_points,
  CASE WHEN s.ID IS NOT NULL THEN s.fetched_at ELSE t.fetched_at END AS fetched_at,
  CASE WHEN s.ID IS NOT NULL THEN 'source' ELSE 'target' END AS origin
FROM t FULL OUTER JOIN s ON t.ID = s.ID"""

_VALID_LATEST = _LATEST + """, v AS (
  SELECT ID, AddressInfo.Latitude AS lat, AddressInfo.Longitude AS lon, Connections FROM latest
  WHERE AddressInfo.Latitude IS NOT NULL AND AddressInfo.Longitude IS NOT NULL
    AND AddressInfo.Latitude BETWEEN -90 AND 90 AND AddressInfo.Longitude BETWEEN -180 AND 180
    AND NOT (AddressInfo.Latitude = 0 AND AddressInfo.Longitude = 0)
)"""

_HAVERSINE = """2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin((radians(d.lat) - radians(v.lat)) / 2), 2)
    + cos(radians(v.lat)) * cos(radians(d.lat)) * pow(sin((radians(d.lon) - radians(v.lon)) / 2), 2))))"""

# Brute force over all (site, DC site) pairs: fine for a reference at test scale.
NEAREST_DC_SITE_SQL = f"""WITH {_VALID_LATEST}, dc AS (
  SELECT * FROM v
  WHERE len(list_filter(Connections, lambda c: c.CurrentType.Title = 'DC' AND c.PowerKW >= 50)) > 0
), pairs AS (
  SELECT v.ID, d.ID AS nearest_id, {_HAVERSINE} AS distance_km
  FROM v JOIN dc d ON d.ID <> v.ID
  QUALIFY row_number() OVER (PARTITION BY v.ID ORDER BY distance_km, d.ID) = 1
)
SELECT v.ID, pairs.nearest_id, pairs.distance_km FROM v LEFT JOIN pairs USING (ID)"""

# Brute-force links, then connected components by recursive label spreading.
DUPLICATE_SITE_CLUSTERS_SQL = f"""WITH RECURSIVE {_VALID_LATEST}, links AS (
  SELECT v.ID AS src, d.ID AS dst FROM v JOIN v d ON d.ID <> v.ID
    AND abs(d.lat - v.lat) < 0.001
    AND {_HAVERSINE} <= 0.025
), reach(node, label) AS (
  SELECT ID, ID FROM v
  UNION
  SELECT l.dst, r.label FROM reach r JOIN links l ON l.src = r.node
), comp AS (
  SELECT node AS ID, min(label) AS cluster_id FROM reach GROUP BY node
), sized AS (
  SELECT ID, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
)
SELECT ID, cluster_id, cluster_size FROM sized WHERE cluster_size >= 2"""
