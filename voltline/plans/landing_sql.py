"""Reference SQL (DuckDB dialect) for the landing and API-health jobs in :mod:`voltline.plans.landing`."""

_CLASSIFIED = """r AS (
  SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END,
                   false) AS usable
  FROM api_responses
)"""

LANDING_REQUEST_SUMMARY_SQL = f"""WITH {_CLASSIFIED}
SELECT request_id, status, fetched_at, usable,
  CASE WHEN usable THEN CAST(json_array_length(body) AS BIGINT) ELSE 0 END AS landed
FROM r"""

RESPONSE_QUARANTINE_SQL = f"""WITH {_CLASSIFIED}
SELECT request_id, status,
  CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_status'
       ELSE 'bad_body' END AS reason
FROM r WHERE NOT usable"""

LANDING_INGEST_SQL = f"""WITH {_CLASSIFIED}, e AS (
  SELECT request_id, fetched_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS rec,
    generate_subscripts(CAST(json_extract(body, '$[*]') AS JSON[]), 1) AS element_no
  FROM r WHERE usable
)
SELECT request_id, CAST(element_no AS INTEGER) AS element_no,
  TRY_CAST(json_extract(rec, '$.ID') AS BIGINT) AS ID, json_extract_string(rec, '$.UUID') AS UUID,
  fetched_at
FROM e"""

API_HEALTH_DAILY_SQL = f"""WITH {_CLASSIFIED}
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status IS NULL) AS timeouts,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE status = 200 AND NOT usable) AS bad_bodies,
  max(elapsed_ms) AS max_elapsed_ms,
  CAST(quantile_disc(elapsed_ms, 0.5) AS INTEGER) AS median_elapsed_ms
FROM r GROUP BY 1"""

BODY_FIELD_COVERAGE_SQL = f"""WITH {_CLASSIFIED}, e AS (
  SELECT unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS rec FROM r WHERE usable
), k AS (
  SELECT rec, unnest(json_keys(rec)) AS field FROM e WHERE json_type(rec) = 'OBJECT'
)
SELECT field, count(*) FILTER (WHERE json_type(rec, '$."' || field || '"') <> 'NULL')
    AS records_with_field,
  (SELECT count(*) FROM e) AS records_total
FROM k GROUP BY field"""
