"""Reference SQL (DuckDB dialect) for the check-in analytics in :mod:`voltline.plans.checkins`."""

_DEDUPED = """ck AS (
  SELECT DISTINCT ON (checkin_id) * FROM checkins
)"""

_SITE_OPERATOR = """site_op AS (
  SELECT ID AS poi_id, OperatorInfo.ID AS operator_id FROM poi_snapshots
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

CHECKIN_DEDUPE_SQL = f"""WITH {_DEDUPED}
SELECT checkin_id, poi_id, connection_id, user_ref, comment_type, checkin_status, is_positive,
  rating, comment, created_at, received_at
FROM ck"""

SITE_RELIABILITY_SQL = f"""WITH {_DEDUPED}
SELECT poi_id, count(*) AS checkins, count(*) FILTER (WHERE is_positive) AS positive,
  count(*) FILTER (WHERE NOT is_positive) AS negative,
  CASE WHEN count(*) FILTER (WHERE is_positive IS NOT NULL) > 0
       THEN (count(*) FILTER (WHERE NOT is_positive))::DOUBLE
            / count(*) FILTER (WHERE is_positive IS NOT NULL) END AS failure_share,
  max(created_at) AS last_checkin_at
FROM ck GROUP BY poi_id"""

OPERATOR_RELIABILITY_SQL = f"""WITH {_DEDUPED}, {_SITE_OPERATOR}
SELECT operator_id, count(DISTINCT poi_id) AS sites, count(*) AS checkins,
  count(*) FILTER (WHERE is_positive) AS positive,
  count(*) FILTER (WHERE NOT is_positive) AS negative,
  CASE WHEN count(*) FILTER (WHERE is_positive IS NOT NULL) > 0
       THEN (count(*) FILTER (WHERE NOT is_positive))::DOUBLE
            / count(*) FILTER (WHERE is_positive IS NOT NULL) END AS failure_share
FROM ck JOIN site_op USING (poi_id) GROUP BY operator_id"""

ORPHAN_CHECKINS_SQL = f"""WITH {_DEDUPED}
SELECT checkin_id, poi_id, created_at FROM ck
WHERE poi_id NOT IN (SELECT ID FROM poi_snapshots)"""

CHECKIN_ASOF_SITE_STATUS_SQL = f"""WITH {_DEDUPED}, recs AS (
  SELECT DISTINCT ON (ID, fetch_id) ID, fetch_id, fetched_at, StatusType.Title AS status
  FROM poi_snapshots
), m AS (
  SELECT ck.checkin_id, ck.poi_id, ck.created_at, ck.checkin_status, r.status, r.fetched_at
  FROM ck LEFT JOIN recs r ON r.ID = ck.poi_id AND r.fetched_at <= ck.created_at
  WHERE ck.created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ck.checkin_id
                             ORDER BY r.fetched_at DESC NULLS LAST, r.fetch_id DESC NULLS LAST) = 1
)
SELECT checkin_id, poi_id, created_at, checkin_status, status AS site_status,
  fetched_at AS snapshot_fetched_at
FROM m"""

NEGATIVE_KEYWORDS_SQL = f"""WITH {_DEDUPED}, t AS (
  SELECT DISTINCT checkin_id, lower(tok) AS token
  FROM (SELECT checkin_id, unnest(regexp_split_to_array(comment, '[^\\p{{L}}\\p{{Nd}}]+')) AS tok
        FROM ck WHERE is_positive = false AND comment IS NOT NULL)
  WHERE tok <> ''
), c AS (
  SELECT token, count(*) AS checkins FROM t GROUP BY token
)
SELECT CAST(row_number() OVER (ORDER BY checkins DESC, token) AS INTEGER) AS rank, token, checkins
FROM c ORDER BY checkins DESC, token LIMIT 20"""
