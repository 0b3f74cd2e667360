"""Reference SQL (DuckDB dialect) for flattening and the SQL-callable functions."""

# Flattened column name and the nested path it comes from, in the feed's order.
_FLAT_COLUMNS = [
    ("ID", "p.ID"), ("UUID", "p.UUID"), ("DataProviderID", "p.DataProviderID"),
    ("OperatorInfo_ID", "p.OperatorInfo.ID"), ("OperatorInfo_Title", "p.OperatorInfo.Title"),
    ("OperatorInfo_WebsiteURL", "p.OperatorInfo.WebsiteURL"),
    ("OperatorInfo_IsPrivateIndividual", "p.OperatorInfo.IsPrivateIndividual"),
    ("UsageType_ID", "p.UsageType.ID"), ("UsageType_Title", "p.UsageType.Title"),
    ("UsageType_IsPayAtLocation", "p.UsageType.IsPayAtLocation"),
    ("UsageType_IsMembershipRequired", "p.UsageType.IsMembershipRequired"),
    ("UsageCost", "p.UsageCost"),
    ("AddressInfo_ID", "p.AddressInfo.ID"), ("AddressInfo_Title", "p.AddressInfo.Title"),
    ("AddressInfo_AddressLine1", "p.AddressInfo.AddressLine1"),
    ("AddressInfo_AddressLine2", "p.AddressInfo.AddressLine2"),
    ("AddressInfo_Town", "p.AddressInfo.Town"),
    ("AddressInfo_StateOrProvince", "p.AddressInfo.StateOrProvince"),
    ("AddressInfo_Postcode", "p.AddressInfo.Postcode"),
    ("AddressInfo_Country_ID", "p.AddressInfo.Country.ID"),
    ("AddressInfo_Country_ISOCode", "p.AddressInfo.Country.ISOCode"),
    ("AddressInfo_Country_Title", "p.AddressInfo.Country.Title"),
    ("AddressInfo_Latitude", "p.AddressInfo.Latitude"),
    ("AddressInfo_Longitude", "p.AddressInfo.Longitude"),
    ("AddressInfo_AccessComments", "p.AddressInfo.AccessComments"),
    ("Connections_ID", "c.ID"), ("Connections_ConnectionTypeID", "c.ConnectionTypeID"),
    ("Connections_ConnectionType_ID", "c.ConnectionType.ID"),
    ("Connections_ConnectionType_Title", "c.ConnectionType.Title"),
    ("Connections_ConnectionType_FormalName", "c.ConnectionType.FormalName"),
    ("Connections_CurrentTypeID", "c.CurrentTypeID"),
    ("Connections_CurrentType_ID", "c.CurrentType.ID"),
    ("Connections_CurrentType_Title", "c.CurrentType.Title"),
    ("Connections_Level_ID", 'c."Level".ID'), ("Connections_Level_Title", 'c."Level".Title'),
    ("Connections_Level_IsFastChargeCapable", 'c."Level".IsFastChargeCapable'),
    ("Connections_StatusType_ID", "c.StatusType.ID"),
    ("Connections_StatusType_Title", "c.StatusType.Title"),
    ("Connections_StatusType_IsOperational", "c.StatusType.IsOperational"),
    ("Connections_Amps", "c.Amps"), ("Connections_Voltage", "c.Voltage"),
    ("Connections_PowerKW", "c.PowerKW"), ("Connections_Quantity", "c.Quantity"),
    ("Connections_Comments", 'c."Comments"'),
    ("NumberOfPoints", "p.NumberOfPoints"), ("GeneralComments", "p.GeneralComments"),
    ("DatePlanned", "p.DatePlanned"), ("DateLastConfirmed", "p.DateLastConfirmed"),
    ("StatusType_ID", "p.StatusType.ID"), ("StatusType_Title", "p.StatusType.Title"),
    ("StatusType_IsOperational", "p.StatusType.IsOperational"),
    ("DateLastStatusUpdate", "p.DateLastStatusUpdate"), ("DateCreated", "p.DateCreated"),
    ("IsRecentlyVerified", "p.IsRecentlyVerified"), ("fetch_id", "p.fetch_id"),
    ("fetched_at", "p.fetched_at"),
]

FLATTEN_NESTED_SQL = """WITH rows AS (
  SELECT p, unnest(p.Connections) AS c FROM poi_snapshots p
  UNION ALL BY NAME
  SELECT p, NULL AS c FROM poi_snapshots p WHERE coalesce(len(p.Connections), 0) = 0
)
SELECT """ + ",\n  ".join(f"{path} AS {name}" for name, path in _FLAT_COLUMNS) + "\nFROM rows"

SQL_EVSE_IDS_SQL = """SELECT ID, fetch_id,
  CASE WHEN UUID IS NULL THEN NULL
       WHEN coalesce(NumberOfPoints, 1) <= 0 THEN CAST([] AS VARCHAR[])
       ELSE list_transform(range(1, coalesce(NumberOfPoints, 1) + 1),
                           lambda i: UUID || '-' || CAST(i AS VARCHAR)) END AS evse_ids
FROM poi_snapshots"""

SQL_TIMEZONE_SQL = """WITH edges AS (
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
SELECT r.ID, r.fetch_id, tz.tzid FROM poi_snapshots r
LEFT JOIN tz ON r.AddressInfo.Latitude = tz.py AND r.AddressInfo.Longitude = tz.px"""

# One branch per flattened column: rows, non-null values, distinct non-null values.
COLUMN_PROFILE_SQL = "WITH flat AS (" + FLATTEN_NESTED_SQL + ")\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS rows, count({name}) AS non_null, "
    f"count(DISTINCT {name}) AS distinct_non_null FROM flat"
    for name, _path in _FLAT_COLUMNS)

# Per-site ordinal of flattened rows: plug ID, fetch time, run, then every other
# column, nulls first (a total order, so only identical rows tie).
_ORDINAL_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in
    ["Connections_ID", "fetched_at", "fetch_id"]
    + [n for n, _ in _FLAT_COLUMNS if n not in ("ID", "Connections_ID", "fetched_at", "fetch_id")])

SQL_CONNECTOR_IDS_SQL = ("WITH flat AS (" + FLATTEN_NESTED_SQL + "), b AS (\n"
                         "  SELECT ID, Connections_ID, UUID,\n"
                         "    row_number() OVER (PARTITION BY ID ORDER BY " + _ORDINAL_ORDER
                         + ") AS n\n  FROM flat\n)\n"
                         "SELECT ID, Connections_ID, CAST(n AS INTEGER) AS Connections_num_of_points,\n"
                         "  CASE WHEN UUID IS NULL THEN NULL ELSE [UUID || '-' || CAST(n AS VARCHAR)] END\n"
                         "    AS connector_ids\nFROM b")
