"""Site analytics over the landed snapshots: latest state, history, quality, registers.

All jobs take ``(spark, root)``; the pure transformations take DataFrames.
"Latest record" always means greatest fetched_at, ties by greater fetch_id;
repeated deliveries (rows equal in ID and fetch_id) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.functions.text import casefold, collapse_space, strip_space
from voltline.operators.buckets import BucketedTable
from voltline.operators.geo import valid_coordinates, zone_of_points
from voltline.operators.history import change_points, changed, with_previous
from voltline.operators.keys import dense_ids, distinct_records, latest_site_records
from voltline.operators.nested import flatten_nested, unique_connections
from voltline.session import read_table, work_path
from voltline.sources.catalog import create_namespace, table_overwrite

QUALITY_NAMESPACE = "charging_quality"


def _n_connections() -> F.Column:
    return F.when(F.col("Connections").isNull(), F.lit(0)).otherwise(F.size("Connections"))


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poi_snapshots")


def plug_stats(df: DataFrame) -> DataFrame:
    """Add per-record plug counts over unique non-null plug IDs: n_plugs, n_dc, max_kw."""
    plugs = unique_connections(F.col("Connections"))
    plugs = F.when(F.col("Connections").isNull(), F.array()).otherwise(plugs)
    return (df.withColumn("__plugs", plugs)
            .withColumn("n_plugs", F.size("__plugs"))
            .withColumn("n_dc", F.size(F.filter("__plugs", lambda p: F.coalesce(
                p["conn"]["CurrentType"]["Title"] == F.lit("DC"), F.lit(False)))))
            .withColumn("max_kw", F.array_max(F.filter(
                F.transform("__plugs", lambda p: p["conn"]["PowerKW"]), lambda x: x.isNotNull())))
            .drop("__plugs"))


# --- latest state --------------------------------------------------------------

def latest_state(snapshots: DataFrame) -> DataFrame:
    """Each site's latest record, reduced to its key attributes."""
    return latest_site_records(
        snapshots, "UUID", F.col("OperatorInfo.ID").alias("operator_id"),
        F.col("StatusType.Title").alias("status"),
        F.col("NumberOfPoints").alias("number_of_points"),
        _n_connections().alias("n_connections")).select(
        "ID", "UUID", "fetch_id", "fetched_at", "operator_id", "status", "number_of_points",
        "n_connections")


def latest_site_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per site with its latest record's attributes."""
    return latest_state(_snapshots(spark, root))


def density_grid(snapshots: DataFrame) -> DataFrame:
    """Sites, plugs, DC plugs and top power per one-degree cell (latest records)."""
    latest = latest_site_records(
        snapshots, F.col("AddressInfo.Latitude").alias("lat"),
        F.col("AddressInfo.Longitude").alias("lon"), "Connections").where(
        valid_coordinates("lat", "lon"))
    return (plug_stats(latest)
            .groupBy(F.floor("lat").cast("int").alias("cell_lat"),
                     F.floor("lon").cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("sites"), F.sum("n_plugs").cast("long").alias("connectors"),
                 F.sum("n_dc").cast("long").alias("dc_connectors"),
                 F.max("max_kw").alias("max_power_kw")))


def charger_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Site and plug counts per one-degree map cell."""
    return density_grid(_snapshots(spark, root))


def plugs_by_type(snapshots: DataFrame, connection_types: DataFrame) -> DataFrame:
    """Plugs per connection type of the latest records, with the register's title."""
    latest = latest_site_records(snapshots, "Connections")
    plugs = latest.select("ID", F.explode(unique_connections(F.col("Connections"))).alias("p"))
    counts = (plugs.groupBy(F.col("p.conn.ConnectionTypeID").alias("connection_type_id"))
              .agg(F.count(F.lit(1)).alias("connectors"),
                   F.count_distinct("ID").alias("sites"),
                   F.count_if(F.col("p.conn.CurrentType.Title") == F.lit("DC")).alias("dc_connectors")))
    register = connection_types.select(
        "connection_type_id", strip_space("title").alias("title"), "is_discontinued")
    return (counts.join(register, "connection_type_id", "left")
            .select("connection_type_id", "title", "is_discontinued", "connectors", "sites",
                    "dc_connectors"))


def connectors_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Plugs per connection type joined to the connection-type register."""
    return plugs_by_type(_snapshots(spark, root), read_table(spark, root, "connection_types"))


def sites_per_operator(snapshots: DataFrame, operators: DataFrame) -> DataFrame:
    """Sites and plugs per operator id of the latest records, checked against the register."""
    latest = plug_stats(latest_site_records(
        snapshots, F.col("OperatorInfo.ID").alias("operator_id"), "Connections"))
    counts = latest.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("n_plugs").cast("long").alias("connectors"))
    register = operators.select(F.col("operator_id").alias("__rid"),
                                strip_space("title").alias("register_title"))
    return (counts.join(register, counts["operator_id"] == register["__rid"], "left")
            .select("operator_id", "register_title",
                    F.col("__rid").isNotNull().alias("in_register"), "sites", "connectors"))


def operator_site_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sites and plugs per operator id, flagging ids missing from the register."""
    return sites_per_operator(_snapshots(spark, root), read_table(spark, root, "operators"))


def title_duplicates(operators: DataFrame) -> DataFrame:
    """Register entries sharing a normalised title (trimmed, collapsed, case-folded)."""
    keyed = operators.select(casefold(collapse_space("title")).alias("title_key"), "operator_id")
    return (keyed.groupBy("title_key")
            .agg(F.array_sort(F.collect_set("operator_id")).alias("operator_ids"))
            .withColumn("n", F.size("operator_ids").cast("long"))
            .where(F.col("n") >= 2))


def operator_title_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Operator register entries that are the same name under different ids."""
    return title_duplicates(read_table(spark, root, "operators"))


def without_plugs(snapshots: DataFrame) -> DataFrame:
    """Sites whose latest record has no usable plug, with the reason."""
    latest = latest_site_records(snapshots, "UUID", "Connections")
    has_id = F.exists("Connections", lambda x: x["ID"].isNotNull())
    reason = (F.when(F.col("Connections").isNull(), F.lit("null"))
              .when(F.size("Connections") == 0, F.lit("empty"))
              .when(~has_id, F.lit("no_ids")))
    return latest.select("ID", "UUID", reason.alias("reason")).where(F.col("reason").isNotNull())


def sites_without_connectors(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose latest record lists no plug with an id."""
    return without_plugs(_snapshots(spark, root))


def usage_mix(snapshots: DataFrame, country: str = "US") -> DataFrame:
    """Share of usage types among a country's sites, per state (latest records)."""
    latest = latest_site_records(
        snapshots, F.col("AddressInfo.Country.ISOCode").alias("iso"),
        F.col("AddressInfo.StateOrProvince").alias("state"),
        F.col("UsageType.Title").alias("usage_type")).where(F.col("iso") == F.lit(country))
    counts = latest.groupBy("state", "usage_type").agg(
        F.count(F.lit(1)).alias("sites"))
    per_state = Window.partitionBy("state")
    return counts.withColumn("share", F.col("sites") / F.sum("sites").over(per_state))


def usage_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix of access types among US sites per state."""
    return usage_mix(_snapshots(spark, root))


# --- landing runs ---------------------------------------------------------------

def run_lateness(snapshots: DataFrame) -> DataFrame:
    """Per landing run: whether an earlier-numbered run fetched later data, and its rank."""
    runs = snapshots.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    # One row per run: the run table is tiny, so global windows over it are cheap.
    before = Window.orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    return (runs.withColumn("landed_late", F.coalesce(
                F.max("fetched_at").over(before) > F.col("fetched_at"), F.lit(False)))
            .withColumn("fetch_rank", F.row_number().over(
                Window.orderBy("fetched_at", "fetch_id")).cast("long")))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Landing runs that arrived after a run that fetched later data."""
    return run_lateness(_snapshots(spark, root))


def repeats_per_run(snapshots: DataFrame) -> DataFrame:
    """Per run: rows, distinct rows (all columns, nulls equal) and distinct sites."""
    cols = [c for c in snapshots.columns]
    distinct_rows = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_run = distinct_rows.groupBy("fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.sum("__n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("ID").alias("distinct_sites"))
    return per_run.select("fetch_id", "fetched_at", "rows", "distinct_rows", "distinct_sites")


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deliveries of identical site records per landing run."""
    return repeats_per_run(_snapshots(spark, root))


# --- validation -------------------------------------------------------------------

_HOUR, _SIXTY = "([01][0-9]|2[0-3])", "[0-5][0-9]"
_TIME = rf"(T{_HOUR}:{_SIXTY}(:{_SIXTY}(\.[0-9]+)?)?(Z|[+-]{_HOUR}:?{_SIXTY})?)?"
DATE_PLANNED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME + "$"


def violations(snapshots: DataFrame) -> DataFrame:
    """One row per (ID, fetch_id, rule) broken by a distinct record."""
    lat, lon = F.col("AddressInfo.Latitude"), F.col("AddressInfo.Longitude")
    dp = F.col("DatePlanned")
    conns = F.col("Connections")
    valid_date = dp.rlike(DATE_PLANNED_PATTERN) & F.try_to_date(
        F.substring(dp, 1, 10), "yyyy-MM-dd").isNotNull()
    rules = [
        ("uuid_null", F.col("UUID").isNull()),
        ("coord_missing", lat.isNull() | lon.isNull()),
        ("coord_range", ~lat.between(-90, 90) | ~lon.between(-180, 180)),
        ("coord_zero", (lat == 0) & (lon == 0)),
        ("points_negative", F.col("NumberOfPoints") < 0),
        ("date_planned_invalid", dp.isNotNull() & ~F.coalesce(valid_date, F.lit(False))),
        ("power_range", F.exists(conns, lambda x: (x["PowerKW"] < 0) | (x["PowerKW"] >= 100000))),
        ("connection_id_null", F.exists(conns, lambda x: x["ID"].isNull())),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (distinct_records(snapshots)
            .select("ID", "fetch_id", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule")))


def snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of landed records, written to a quarantine table."""
    create_namespace(spark, QUALITY_NAMESPACE)
    return table_overwrite(violations(_snapshots(spark, root)),
                           f"{QUALITY_NAMESPACE}.snapshot_violations")


# --- history ----------------------------------------------------------------------

def transitions(snapshots: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive records of a site."""
    h = with_previous(snapshots, {"status": F.col("StatusType.Title")})
    moves = h.where(change_points(h, ["status"]))
    return (moves.groupBy(F.col("prev_status").alias("from_status"),
                          F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("ID").alias("sites")))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Changes of site status between consecutive snapshots."""
    return transitions(_snapshots(spark, root))


def operator_change_summary(snapshots: DataFrame) -> DataFrame:
    """Sites whose operator id changed between consecutive records."""
    h = with_previous(snapshots, {"op": F.col("OperatorInfo.ID")})
    is_change = change_points(h, ["op"])
    per_site = h.groupBy("ID").agg(
        F.min_by("op", F.struct("fetched_at", "fetch_id")).alias("first_operator_id"),
        F.max_by("op", F.struct("fetched_at", "fetch_id")).alias("last_operator_id"),
        F.count_if(is_change).alias("changes"),
        F.max(F.when(is_change, F.col("fetched_at"))).alias("last_change_at"))
    return per_site.where(F.col("changes") > 0)


def operator_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose operator changed between snapshots."""
    return operator_change_summary(_snapshots(spark, root))


CHANGE_FIELDS = ("operator_id", "status", "number_of_points", "n_connections")


def field_changes(snapshots: DataFrame) -> DataFrame:
    """One row per site field whose value changed from the previous record."""
    h = with_previous(snapshots, {
        "operator_id": F.col("OperatorInfo.ID").cast("string"),
        "status": F.col("StatusType.Title"),
        "number_of_points": F.col("NumberOfPoints").cast("string"),
        "n_connections": _n_connections().cast("string"),
    })
    entries = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"prev_{n}").alias("old_value"),
                                 F.col(n).alias("new_value"),
                                 changed(F.col(n), F.col(f"prev_{n}")).alias("diff"))
                        for n in CHANGE_FIELDS])
    return (h.where(F.col("seq") > 1)
            .select("ID", F.col("fetched_at").alias("changed_at"), F.explode(entries).alias("e"))
            .where("e.diff")
            .select("ID", "changed_at", "e.field", "e.old_value", "e.new_value"))


def location_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Change-data feed: one row per changed site field between consecutive snapshots."""
    return field_changes(_snapshots(spark, root))


def plug_changes(snapshots: DataFrame) -> DataFrame:
    """Plugs added, removed or re-rated between consecutive records of each site."""
    plugs = F.transform(unique_connections(F.col("Connections")),
                        lambda p: F.struct(p["conn"]["ID"].alias("id"),
                                           p["conn"]["PowerKW"].alias("kw")))
    h = with_previous(snapshots, {"plugs": F.coalesce(plugs, F.array().cast(
        "array<struct<id:bigint,kw:double>>"))})
    pairs = h.where(F.col("seq") > 1).select("ID", F.col("fetched_at").alias("changed_at"),
                                            "plugs", "prev_plugs")
    new = pairs.select("ID", "changed_at", F.explode("plugs").alias("p")).select(
        "ID", "changed_at", F.col("p.id").alias("connection_id"), F.col("p.kw").alias("new_kw"))
    old = pairs.select("ID", "changed_at", F.explode("prev_plugs").alias("p")).select(
        "ID", "changed_at", F.col("p.id").alias("connection_id"), F.col("p.kw").alias("old_kw"))
    marked = (new.withColumn("__in_new", F.lit(True))
              .join(old.withColumn("__in_old", F.lit(True)),
                    ["ID", "changed_at", "connection_id"], "full_outer")
              .fillna(False, subset=["__in_new", "__in_old"]))
    change = (F.when(~F.col("__in_old"), F.lit("added"))
              .when(~F.col("__in_new"), F.lit("removed"))
              .when(changed(F.col("old_kw"), F.col("new_kw")), F.lit("rerated")))
    return (marked.select("ID", "changed_at", "connection_id", change.alias("change"),
                          F.col("old_kw").alias("old_power_kw"),
                          F.col("new_kw").alias("new_power_kw"))
            .where(F.col("change").isNotNull()))


def connector_changes(spark: SparkSession, root: str) -> DataFrame:
    """Plugs added, removed or re-rated between consecutive snapshots."""
    return plug_changes(_snapshots(spark, root))


SCD2_FIELDS = ("operator_id", "status", "number_of_points", "address_line1", "latitude",
               "longitude")


def scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Type-2 versions of tracked site attributes with validity intervals."""
    h = with_previous(snapshots, {
        "operator_id": F.col("OperatorInfo.ID"), "status": F.col("StatusType.Title"),
        "number_of_points": F.col("NumberOfPoints"),
        "address_line1": F.col("AddressInfo.AddressLine1"),
        "latitude": F.col("AddressInfo.Latitude"), "longitude": F.col("AddressInfo.Longitude")})
    starts = h.where((F.col("seq") == 1) | change_points(h, SCD2_FIELDS))
    w = Window.partitionBy("ID").orderBy("valid_from", "fetch_id")
    return (starts.select("ID", F.col("fetched_at").alias("valid_from"), "fetch_id", *SCD2_FIELDS)
            .withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select("ID", "valid_from", "valid_to", "is_current", *SCD2_FIELDS))


def scd2_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Full type-2 history of site attributes, written as a history table."""
    create_namespace(spark, QUALITY_NAMESPACE)
    return table_overwrite(scd2_versions(_snapshots(spark, root)),
                           f"{QUALITY_NAMESPACE}.location_history")


def run_deltas(snapshots: DataFrame) -> DataFrame:
    """Per run: UUIDs inserted, updated, unchanged, or too late to apply."""
    recs = distinct_records(snapshots.where(F.col("UUID").isNotNull()))
    value_cols = [c for c in recs.columns if c not in ("fetch_id", "fetched_at")]
    recs = recs.withColumn("__v", F.struct(*value_cols))
    earlier = Window.partitionBy("UUID").orderBy("fetch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    stored = F.max_by(F.struct(F.col("fetched_at").alias("at"), F.col("__v").alias("v")),
                      F.struct("fetched_at", "fetch_id")).over(earlier)
    outcome = (F.when(F.col("__s").isNull(), F.lit("inserted"))
               .when(F.col("__s.at") > F.col("fetched_at"), F.lit("stale"))
               .when(~F.col("__s.v").eqNullSafe(F.col("__v")), F.lit("updated"))
               .otherwise(F.lit("unchanged")))
    per = recs.withColumn("__s", stored).select("fetch_id", outcome.alias("o"))
    return per.groupBy("fetch_id").agg(
        *[F.count_if(F.col("o") == F.lit(o)).alias(o)
          for o in ("inserted", "updated", "unchanged", "stale")])


def run_delta_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landing run: sites inserted, updated, unchanged or delivered too late."""
    return run_deltas(_snapshots(spark, root))


# --- keys, zones, flattening, upsert -------------------------------------------------

def location_keys(snapshots: DataFrame) -> DataFrame:
    """Dense location ids by (latest AddressInfo.ID, UUID) over distinct non-null UUIDs."""
    latest = (snapshots.where(F.col("UUID").isNotNull())
              .groupBy("UUID")
              .agg(F.max_by(F.col("AddressInfo.ID"), F.struct("fetched_at", "fetch_id"))
                   .alias("address_id")))
    return dense_ids(latest, ["address_id", "UUID"], "location_id")


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Dense gap-free location ids over a total order, independent of partitioning."""
    return location_keys(_snapshots(spark, root)).select("UUID", "address_id", "location_id")


def timezone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Time zone of every distinct site coordinate pair."""
    pts = _snapshots(spark, root).select(F.col("AddressInfo.Latitude").alias("latitude"),
                                         F.col("AddressInfo.Longitude").alias("longitude"))
    return zone_of_points(pts, read_table(spark, root, "tz_polygons"))


def flatten_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed flattened: one row per record and plug, structs as columns."""
    return flatten_nested(_snapshots(spark, root))


def profile_columns(flat: DataFrame) -> DataFrame:
    """Rows, non-null and exact distinct non-null values per column.

    Values are unpivoted to (column, text); doubles are normalised so -0.0 and
    0.0 count once.  Distinct values are found by a shuffle on (column, value)
    and then counted per column, so no column's values meet in one task.
    """
    texts = []
    for f in flat.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        texts.append(F.struct(F.lit(f.name).alias("k"), c.cast("string").alias("v")))
    cells = flat.select(F.explode(F.array(*texts)).alias("c")).select("c.k", "c.v")
    total = flat.count()
    values = cells.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    return (values.groupBy(F.col("k").alias("column_name"))
            .agg(F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).cast("long")
                 .alias("non_null"),
                 F.count("v").alias("distinct_non_null"))
            .select("column_name", F.lit(total).cast("long").alias("rows"), "non_null",
                    "distinct_non_null"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every flattened column of the landed feed."""
    return profile_columns(flatten_nested(_snapshots(spark, root)))


def site_state(snapshots: DataFrame, origin: str) -> DataFrame:
    """Each site's latest record in short, marked with where it comes from."""
    return latest_site_records(
        snapshots, "UUID", F.col("OperatorInfo.ID").alias("operator_id"), F.col("StatusType.Title").alias("status"),
        F.col("NumberOfPoints").alias("number_of_points")).select(
        "ID", "UUID", "operator_id", "status", "number_of_points", "fetched_at", F.lit(origin).alias("origin"))


UPSERT_CUTOFF = "2025-01-01 00:00:00"


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the sites as known before the cutoff, upsert those fetched since, and read the table.

    Only the buckets that hold changed sites are written again.
    """
    snapshots, later = _snapshots(spark, root), F.col("fetched_at") >= F.lit(UPSERT_CUTOFF).cast("timestamp")
    target, source = site_state(snapshots.where(~later), "target"), site_state(snapshots.where(later), "source")
    table = BucketedTable(spark, work_path(spark, "site_state"), target.schema, "ID", buckets=64)
    table.upsert(target)
    table.upsert(source)
    return table.read()


# --- proximity --------------------------------------------------------------------

def valid_latest_coordinates(snapshots: DataFrame) -> DataFrame:
    """Latest records with valid coordinates: ID, lat, lon, Connections."""
    return (latest_site_records(snapshots, F.col("AddressInfo.Latitude").alias("lat"),
                                F.col("AddressInfo.Longitude").alias("lon"), "Connections")
            .select("ID", "lat", "lon", "Connections")
            .where(valid_coordinates("lat", "lon")))


def nearest_dc(snapshots: DataFrame, min_kw: float = 50.0) -> DataFrame:
    """Nearest other site with a DC plug of at least ``min_kw``, and its distance."""
    from voltline.operators.proximity import nearest_target
    sites = valid_latest_coordinates(snapshots)
    is_dc = F.exists("Connections", lambda c: (c["CurrentType"]["Title"] == F.lit("DC"))
                     & (c["PowerKW"] >= F.lit(min_kw)))
    dc = sites.where(F.coalesce(is_dc, F.lit(False)))
    return nearest_target(sites, dc, "ID", "lat", "lon").withColumnRenamed("nearest_ID",
                                                                           "nearest_id")


def nearest_dc_site(spark: SparkSession, root: str) -> DataFrame:
    """For each site, the nearest other DC fast-charging site and its distance."""
    return nearest_dc(_snapshots(spark, root))


def duplicate_clusters(snapshots: DataFrame, radius_km: float = 0.025) -> DataFrame:
    """Clusters of sites linked transitively by being within ``radius_km``."""
    from voltline.operators.proximity import proximity_clusters
    return proximity_clusters(valid_latest_coordinates(snapshots), "ID", "lat", "lon", radius_km)


def duplicate_site_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Sites entered more than once for the same place (within 25 m, transitively)."""
    return duplicate_clusters(_snapshots(spark, root))
