"""Silver stage: normalise site records into location, charge-point and connector tables.

Default semantics (one landing):

* one location per site UUID, from the site's latest record; null UUIDs are
  rejected; ``location_id`` is dense 1..N ordered by (AddressInfo.ID, UUID);
* one charge point (EVSE) per site and point number p = 1..n, n = NumberOfPoints
  (1 when null; n <= 0 gives none); ``evse_id`` dense by (site ID, p);
* one connector per plug with a non-null ID, linked to its site's first charge
  point; a plug ID listed by two sites keeps the lower ``evse_id``.

``build_silver_as_written`` builds the legacy per-row layout of the three
tables: one location per flattened row, EVSEs fanned out per flattened row, and
connectors deduplicated on plug ID only.  The reports then use its
EVSE-id-to-location-id join.  Tie-breaks are explicit in both modes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions.columns import (address_concat, audit_timestamp, int_id, int_or_null,
                                        planned_date, power_decimal, status_class)
from voltline.operators.geo import attach_zone
from voltline.operators.keys import LATEST_ORDER, dense_ids, first_per_key, latest_per_key
from voltline.operators.nested import connector_source_id, evse_fan_out, unique_connections
from voltline.schemas import CONNECTOR_SCHEMA, EVSE_SCHEMA, LOCATION_SCHEMA, conform
from voltline.session import saved

DEFAULT_RUN_TS = "2025-01-01 00:00:00"
DEFAULT_SOURCE_LABEL = "SITE_API"


@dataclass
class SilverTables:
    """The three silver tables of one load."""

    locations: DataFrame
    evses: DataFrame
    connectors: DataFrame


# Record fields the silver tables read; nothing else is carried through the shuffle.
SITE_FIELDS = ("ID", "UUID", "NumberOfPoints", "Connections", "DatePlanned", "AddressInfo",
               "StatusType", "OperatorInfo")


# Parts of the nested fields that the silver tables read.
ADDRESS_PARTS = ("ID", "AddressLine1", "AddressLine2", "Town", "StateOrProvince", "Postcode", "Latitude", "Longitude")
PLUG_PARTS = ("ID", "Voltage", "Amps", "PowerKW")
PLUG_TITLES = ("ConnectionType", "CurrentType")


def site_fields(snapshots: DataFrame) -> DataFrame:
    """Records with a UUID, their nested fields reduced to the parts that the silver tables read.

    Most of a record is text that no table holds; without it, records are small enough to be
    sorted and compared in memory.
    """
    title = lambda field: F.struct(F.col(f"{field}.Title").alias("Title")).alias(field)
    plugs = F.arrays_zip(*(F.col(f"Connections.{p}").alias(p) for p in PLUG_PARTS),
                         *(F.col(f"Connections.{p}.Title").alias(p) for p in PLUG_TITLES))
    reduced = {
        "AddressInfo": F.struct(*(F.col(f"AddressInfo.{p}").alias(p) for p in ADDRESS_PARTS),
                                F.struct(F.col("AddressInfo.Country.ISOCode").alias("ISOCode")).alias("Country")).alias("AddressInfo"),
        "Connections": F.transform(plugs, lambda c: F.struct(
            *(c[p].alias(p) for p in PLUG_PARTS), *(F.struct(c[p].alias("Title")).alias(p) for p in PLUG_TITLES))).alias("Connections"),
        "StatusType": title("StatusType"), "OperatorInfo": title("OperatorInfo")}
    return snapshots.where(F.col("UUID").isNotNull()).select(*(reduced.get(c, c) for c in (*SITE_FIELDS, *LATEST_ORDER)))


def site_records(snapshots: DataFrame) -> DataFrame:
    """Reject null UUIDs and keep each UUID's latest record (fetched_at, then fetch_id).

    A site has few records for each landing run, so they meet in one task first and are sorted only there.
    The chosen ones are saved, since the zone lookup and the numbering read them several times.
    """
    records = site_fields(snapshots).repartition("UUID")
    return saved(snapshots.sparkSession, latest_per_key(records, ("UUID",), LATEST_ORDER), "site_records")


def _location_fields(sites: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    a = F.col("AddressInfo")
    return sites.select(
        "ID", "UUID", "NumberOfPoints", "Connections", "DatePlanned", *extra,
        a.getField("ID").alias("address_id"),
        a.getField("AddressLine1").alias("name"),
        a.getField("Country").getField("ISOCode").alias("country_code"),
        address_concat(a.getField("AddressLine1"), a.getField("AddressLine2")).alias("address"),
        a.getField("Town").alias("city"),
        a.getField("StateOrProvince").alias("county"),
        a.getField("Postcode").alias("postal_code"),
        a.getField("Latitude").alias("latitude"),
        a.getField("Longitude").alias("longitude"),
        status_class(F.col("StatusType").getField("Title")).alias("status"),
        F.col("OperatorInfo").getField("Title").alias("operator"),
        F.col("OperatorInfo").getField("Title").alias("owning_company"),
    )


def _created(df: DataFrame, ts):
    """A row's existing ``created`` when the frame carries one, else the run time."""
    return F.col("created") if "created" in df.columns else ts


def location_projection(keyed: DataFrame, run_ts: str | Column | None, source_label: str,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """Map keyed site rows to the typed location columns (``created`` kept if present), then the ``extra`` ones."""
    ts = audit_timestamp(run_ts)
    return conform(keyed.select(
        int_id("location_id").alias("location_id"),
        F.col("UUID").alias("source_location_id"),
        F.lit("PUBLIC").alias("location_type"),
        "name", "country_code", "address", "city", "county", "postal_code",
        "latitude", "longitude", "timezone", "status", "operator", "owning_company",
        F.lit(source_label).alias("source"),
        _created(keyed, ts).alias("created"), ts.alias("modified"), ts.alias("processed"),
        planned_date("DatePlanned").alias("commissioned"), *extra,
    ), LOCATION_SCHEMA, extra)


def keyed_sites(sites: DataFrame, zones: DataFrame, start: int = 1) -> DataFrame:
    """Site fields with time zone and dense ``location_id`` by (AddressInfo.ID, UUID).

    The site selection is checkpointed first: numbering reads its input twice
    (range sampling, then the shuffle), and one site row per UUID is far smaller
    than the snapshot history it is aggregated from.
    """
    fields = attach_zone(_location_fields(sites), zones, "latitude", "longitude", "timezone")
    return dense_ids(fields.checkpoint(eager=True), ["address_id", "UUID"], "location_id",
                     start=start)


def evse_rows(keyed: DataFrame, start: int = 1) -> DataFrame:
    """Fan sites out to charge points and number them by (site ID, point, UUID)."""
    points = evse_fan_out(
        keyed.select("ID", "UUID", "NumberOfPoints", "location_id", "latitude", "longitude"),
        "UUID", "NumberOfPoints", point_col="point", id_col="source_evse_id")
    return dense_ids(points, ["ID", "point", "UUID"], "evse_id", start=start)


def evse_projection(rows: DataFrame, run_ts: str | Column | None, source_label: str,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Map numbered charge points to the typed EVSE columns."""
    ts = audit_timestamp(run_ts)
    return conform(rows.select(
        int_id("evse_id").alias("evse_id"), int_id("location_id").alias("location_id"),
        F.lit(source_label).alias("source"), "source_evse_id", "latitude", "longitude",
        _created(rows, ts).alias("created"), ts.alias("modified"), ts.alias("processed"), *extra,
    ), EVSE_SCHEMA, extra)


def connector_rows(keyed: DataFrame, evses: DataFrame) -> DataFrame:
    """One row per plug of sites with charge points, linked to the site's point 1."""
    first_points = evses.where(F.col("point") == 1).select("UUID", "evse_id")
    plugs = (keyed.where(F.coalesce(F.col("NumberOfPoints"), F.lit(1)) > 0)
             .select("UUID", F.explode(unique_connections(F.col("Connections"))).alias("c"))
             .join(first_points, "UUID")
             .select("UUID", "evse_id", F.col("c.k").alias("k"), F.col("c.conn").alias("conn"))
             .withColumn("connector_id", F.col("conn.ID")))
    return first_per_key(plugs, ["connector_id"], ["evse_id", "UUID"])


def connector_projection(rows: DataFrame, run_ts: str | Column | None, source_label: str,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Map plugs to the typed connector columns."""
    ts = audit_timestamp(run_ts)
    c = F.col("conn")
    return conform(rows.select(
        "connector_id", int_id("evse_id").alias("evse_id"),
        F.lit(source_label).alias("source"),
        connector_source_id("UUID", "k").alias("source_connector_id"),
        c.getField("ConnectionType").getField("Title").alias("connector_type"),
        c.getField("CurrentType").getField("Title").alias("power_type"),
        int_or_null(c.getField("Voltage")).alias("voltage"),
        int_or_null(c.getField("Amps")).alias("amperage"),
        power_decimal(c.getField("PowerKW")).alias("power_kw"),
        _created(rows, ts).alias("created"), ts.alias("modified"), ts.alias("processed"), *extra,
    ), CONNECTOR_SCHEMA, extra)


def build_silver(snapshots: DataFrame, zones: DataFrame, run_ts: str | None = DEFAULT_RUN_TS,
                 source_label: str = DEFAULT_SOURCE_LABEL) -> SilverTables:
    """Build the three silver tables of one landing (default semantics)."""
    keyed = keyed_sites(site_records(snapshots), zones)
    evses = evse_rows(keyed)
    connectors = connector_rows(keyed, evses)
    return SilverTables(
        locations=location_projection(keyed, run_ts, source_label),
        evses=evse_projection(evses, run_ts, source_label),
        connectors=connector_projection(connectors, run_ts, source_label),
    )


# ---------------------------------------------------------------------------
# As-written mode: the legacy per-row table layout.
# ---------------------------------------------------------------------------

def bronze_rows_of_sites(sites: DataFrame) -> DataFrame:
    """Flattened rows of the landing: one per site record and plug (outer explode).

    ``ordinal`` numbers a site's rows 1..k by plug ID (nulls first, then list
    position); a site has at most a few dozen plugs, so the window groups are small.
    """
    rows = sites.select("*", F.posexplode_outer("Connections").alias("__pos", "conn"))
    w = Window.partitionBy("UUID").orderBy(F.col("conn.ID").asc_nulls_first(),
                                           F.col("__pos").asc_nulls_first())
    return rows.withColumn("ordinal", F.row_number().over(w)).drop("__pos")


def build_silver_as_written(snapshots: DataFrame, zones: DataFrame,
                            run_ts: str | None = DEFAULT_RUN_TS,
                            source_label: str = DEFAULT_SOURCE_LABEL) -> SilverTables:
    """Build the tables in the legacy per-row layout (one location per flattened row).

    Locations: one per flattened row, numbered by (AddressInfo.ID, ordinal).
    EVSEs: every flattened row fanned out by the point count, numbered by
    (site ID, ordinal, point).  Connectors: the fanned rows deduplicated on plug
    ID alone (null IDs collapse to one row), keeping the lowest ``evse_id``.
    """
    rows = bronze_rows_of_sites(site_records(snapshots))
    fields = attach_zone(_location_fields(rows, extra=("ordinal", "conn")), zones,
                         "latitude", "longitude", "timezone")
    keyed = dense_ids(fields, ["address_id", "ordinal", "UUID"], "location_id")
    points = evse_fan_out(
        keyed.select("ID", "UUID", "NumberOfPoints", "location_id", "latitude", "longitude",
                     "ordinal", "conn"),
        "UUID", "NumberOfPoints", point_col="point", id_col="source_evse_id")
    evses = dense_ids(points, ["ID", "ordinal", "point", "UUID"], "evse_id")
    plugs = (evses.withColumn("connector_id", F.col("conn.ID"))
             .withColumn("k", F.col("ordinal")))
    connectors = first_per_key(plugs, ["connector_id"], ["evse_id", "ordinal"])
    return SilverTables(
        locations=location_projection(keyed, run_ts, source_label),
        evses=evse_projection(evses, run_ts, source_label),
        connectors=connector_projection(connectors, run_ts, source_label),
    )
