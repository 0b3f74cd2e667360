"""The charging network over time and on the map: growth, availability, coverage, addresses.

All jobs take ``(spark, root)``; the transformations beside them take DataFrames.  A
site's *timeline* is its snapshots in order of fetch time, one per fetch time, so runs
that landed late fall into place and repeated deliveries don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.functions.text import collapse_space, strip_space
from voltline.operators.geo import valid_coordinates
from voltline.operators.keys import latest_site_records
from voltline.operators.nested import unique_connections
from voltline.operators.proximity import nearest_target
from voltline.session import read_table
from voltline.sources.catalog import create_namespace, table_overwrite

HISTORY_NAMESPACE = "charging_history"
#: Statuses of sites that are not, or no longer, part of the running network.
OUT_OF_SERVICE = ("Planned For Future Date", "Removed (Decommissioned)")

#: Postal codes of the US states and the District of Columbia.
US_STATES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California",
    "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois",
    "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana",
    "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York",
    "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon",
    "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina", "SD": "South Dakota",
    "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont", "VA": "Virginia",
    "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poi_snapshots")


def timeline(records: DataFrame, key: str = "ID", ties: tuple[str, ...] = ("fetch_id",)) -> tuple[DataFrame, Window]:
    """One record per key and fetch time, the greatest by ``ties``, and the window in which
    ``lag`` and ``lead`` reach the key's neighbouring records."""
    order = Window.partitionBy(key).orderBy("fetched_at", *ties)
    last = F.lead("fetched_at").over(order)
    return records.withColumn("__next", last).where(
        F.col("__next").isNull() | (F.col("__next") != F.col("fetched_at"))).drop("__next"), order


# --- addresses -------------------------------------------------------------------------

def _trimmed(text: Column) -> Column:
    """Text without surrounding white space; null when nothing is left."""
    return F.nullif(strip_space(text), F.lit(""))


def standard_addresses(snapshots: DataFrame) -> DataFrame:
    """Each site's country, state, city and postal code in one spelling.

    US states become two-letter codes and US postal codes five digits, null when not
    recognised; those of other countries are only trimmed.
    """
    a = F.col("AddressInfo")
    names = {name.upper(): code for code, name in US_STATES.items()} | {code: code for code in US_STATES}
    codes = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    country = F.upper(_trimmed(a["Country"]["ISOCode"]))
    state, postcode = _trimmed(a["StateOrProvince"]), _trimmed(a["Postcode"])
    us = F.coalesce(country == "US", F.lit(False))
    return latest_site_records(
        snapshots, country.alias("country_code"),
        F.when(us, F.element_at(codes, F.upper(state))).otherwise(state).alias("state_code"),
        F.nullif(collapse_space(a["Town"]), F.lit("")).alias("city"),
        F.when(us, F.when(postcode.rlike(r"^[0-9]{5}(-[0-9]{4})?$"), F.left(postcode, F.lit(5))))
        .otherwise(postcode).alias("postal_code"),
    ).select("ID", "country_code", "state_code", "city", "postal_code")


def address_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Bring the sites' addresses to one spelling."""
    return standard_addresses(_snapshots(spark, root))


# --- growth ----------------------------------------------------------------------------

def growth(snapshots: DataFrame) -> DataFrame:
    """Size of the network as known at each fetch time.

    Every record adds only what it changes against the site's record before it; running
    totals over those changes give the sizes; only they, one row per fetch time, meet in one task.
    """
    plugs = F.coalesce(unique_connections(F.col("Connections")), F.array())
    sizes = {
        "sites": F.lit(1),
        "operational_sites": F.coalesce(F.col("StatusType.IsOperational"), F.lit(False)).cast("int"),
        "connectors": F.size(plugs),
        "dc_connectors": F.size(F.filter(plugs, lambda p: p["conn"]["CurrentType"]["Title"] == "DC")),
    }
    records, order = timeline(snapshots.select(
        "ID", "fetched_at", "fetch_id", F.col("OperatorInfo.ID").alias("operator"),
        *(c.alias(n) for n, c in sizes.items())))
    steps = records.select("fetched_at", "operator", F.lag("operator").over(order).alias("before"), *(
        (F.col(n) - F.coalesce(F.lag(n).over(order), F.lit(0))).alias(n) for n in sizes))
    # An operator counts while it runs at least one site.
    moves = steps.where(~F.col("operator").eqNullSafe(F.col("before"))).select("fetched_at", F.inline(F.array(
        F.struct(F.col("operator").alias("operator"), F.lit(1).alias("move")),
        F.struct(F.col("before").alias("operator"), F.lit(-1).alias("move"))))).where("operator IS NOT NULL")
    held = F.sum("move").over(Window.partitionBy("operator").orderBy("fetched_at"))
    active = moves.groupBy("operator", "fetched_at").agg(F.sum("move").alias("move")).select(
        "fetched_at", (held > 0).cast("int").alias("now"), (held - F.col("move") > 0).cast("int").alias("then"))
    changes = steps.groupBy("fetched_at").agg(*(F.sum(n).alias(n) for n in sizes)).join(
        active.groupBy("fetched_at").agg(F.sum(F.col("now") - F.col("then")).alias("operators")), "fetched_at", "left")
    runs = snapshots.select("fetched_at").distinct().join(changes, "fetched_at", "left")
    total = lambda n: F.coalesce(F.sum(n).over(Window.orderBy("fetched_at")), F.lit(0)).cast("long").alias(n)
    return runs.select(F.col("fetched_at").alias("as_of"), *map(total, (
        "sites", "operational_sites", "operators", "connectors", "dc_connectors")))


def network_growth(spark: SparkSession, root: str) -> DataFrame:
    """Show how the network grew from landing run to landing run."""
    return growth(_snapshots(spark, root))


# --- availability ----------------------------------------------------------------------

def availability(snapshots: DataFrame) -> DataFrame:
    """Per operator and month: hours that sites were up, down or of unknown status.

    A record holds until the site's next one, the last until the newest fetch time.
    """
    records, order = timeline(snapshots.select(
        "ID", "fetched_at", "fetch_id", F.col("OperatorInfo.ID").alias("operator_id"),
        F.col("StatusType.IsOperational").alias("up"), F.col("StatusType.Title").alias("title")))
    newest = snapshots.agg(F.max("fetched_at")).scalar()
    spans = records.select("ID", "operator_id", "up", "title", F.col("fetched_at").alias("since"),
                           F.coalesce(F.lead("fetched_at").over(order), newest).alias("until"))
    spans = spans.where(~F.coalesce(F.col("title").isin(*OUT_OF_SERVICE), F.lit(False)) & (F.col("since") < F.col("until")))
    months = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    start, end = F.col("month").cast("timestamp"), F.add_months("month", 1).cast("timestamp")
    parts = spans.withColumn("month", F.explode(months)).withColumn(
        "micros", F.unix_micros(F.least("until", end)) - F.unix_micros(F.greatest("since", start))).where("micros > 0")
    kinds = {"up_hours": F.col("up"), "down_hours": ~F.col("up"), "unknown_hours": F.col("up").isNull()}
    per_site = parts.groupBy("operator_id", "month", "ID").agg(
        *(F.sum(F.when(c, F.col("micros")).otherwise(0)).alias(n) for n, c in kinds.items()))
    found = per_site.groupBy("operator_id", "month").agg(
        F.count("*").alias("sites"), *((F.sum(n) / F.lit(3.6e9)).alias(n) for n in kinds))
    known = F.col("up_hours") + F.col("down_hours")
    return found.withColumn("availability", F.when(known > 0, F.col("up_hours") / known))


def operator_availability_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of site time in working order, per operator and month."""
    return availability(_snapshots(spark, root))


# --- plugs day by day -------------------------------------------------------------------

def plug_days(checkins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Check-in outcomes per plug and UTC day, with the plug's status as known at the day's end."""
    events = checkins.where("connection_id IS NOT NULL AND created_at IS NOT NULL").select(
        "checkin_id", "connection_id", F.to_date("created_at").alias("day"), "is_positive").dropDuplicates(["checkin_id"])
    days = events.groupBy("connection_id", "day").agg(
        F.count("*").alias("checkins"), F.count_if("is_positive").alias("positive"),
        F.count_if(~F.col("is_positive")).alias("negative"))
    seen = snapshots.select("ID", "fetched_at", "fetch_id", F.explode(unique_connections(F.col("Connections"))).alias("plug")).select(
        F.col("plug.conn.ID").alias("connection_id"), F.col("fetched_at").alias("at"), F.lit(1).alias("side"), "fetch_id",
        (-F.col("ID")).alias("site"), F.struct(F.col("plug.conn.StatusType.Title").alias("status"), "fetched_at").alias("known"))
    # Days and snapshots lie on one line per plug; a day ends before a snapshot of the next midnight.
    line = days.withColumns({"at": F.date_add("day", 1).cast("timestamp"), "side": F.lit(0)}).unionByName(
        seen, allowMissingColumns=True)
    before = Window.partitionBy("connection_id").orderBy("at", "side", "fetch_id", "site").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rated = F.col("positive") + F.col("negative")
    return line.withColumn("known", F.last("known", ignorenulls=True).over(before)).where("side = 0").select(
        "connection_id", "day", "checkins", "positive", "negative",
        F.when(rated > 0, F.col("negative") / rated).alias("failure_share"),
        F.col("known.status").alias("plug_status"), F.col("known.fetched_at").alias("snapshot_fetched_at"))


def connector_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of failed check-ins per plug and day, beside the plug's status."""
    return plug_days(read_table(spark, root, "checkins"), _snapshots(spark, root))


# --- coverage --------------------------------------------------------------------------

def coverage_gaps(snapshots: DataFrame, distance_km: float = 50.0, min_kw: float = 50.0) -> DataFrame:
    """One-degree cells, per state, whose sites have no fast DC site within ``distance_km``."""
    a = F.col("AddressInfo")
    fast = F.exists("Connections", lambda c: (c["CurrentType"]["Title"] == "DC") & (c["PowerKW"] >= min_kw))
    sites = latest_site_records(
        snapshots, a["Latitude"].alias("lat"), a["Longitude"].alias("lon"), a["StateOrProvince"].alias("state"),
        F.col("OperatorInfo.ID").alias("operator"), F.coalesce(fast, F.lit(False)).alias("fast"),
    ).where(valid_coordinates("lat", "lon")).withColumns(
        {"cell_lat": F.floor("lat").cast("int"), "cell_lon": F.floor("lon").cast("int")}).checkpoint()
    cell = ["cell_lat", "cell_lon"]
    # A cell with a fast site is covered; only the others need a search.
    bare = sites.groupBy(*cell).agg(F.bool_or("fast").alias("covered")).where("NOT covered").select(*cell)
    open_sites = sites.join(bare, cell)
    nearest = nearest_target(open_sites.select("ID", "lat", "lon"), sites.where("fast").select("ID", "lat", "lon"))
    reached = open_sites.select("ID", *cell).join(nearest.where(F.col("distance_km") <= distance_km), "ID").select(*cell).distinct()
    return open_sites.join(reached, cell, "left_anti").groupBy("state", *cell).agg(
        F.count("*").alias("sites"), F.count_distinct("operator").alias("operators"))


def operator_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Map cells without a fast DC plug within 50 km, per state."""
    return coverage_gaps(_snapshots(spark, root))


# --- charge-point history ----------------------------------------------------------------

def point_versions(snapshots: DataFrame) -> DataFrame:
    """Type-2 history of the sites' charge points 1..n.

    A record that raises the count opens the points it adds, one that lowers it closes
    those it drops, so the work follows the changes, not the number of records.
    """
    n = F.greatest(F.coalesce("NumberOfPoints", F.lit(1)), F.lit(0)).cast("long")
    records, order = timeline(snapshots.where("UUID IS NOT NULL").select("UUID", "ID", "fetched_at", "fetch_id", n.alias("n")),
                              "UUID", ("fetch_id", "ID"))
    steps = records.withColumn("before", F.coalesce(F.lag("n").over(order), F.lit(0))).where("n != before")
    points = steps.select("UUID", "fetched_at", (F.col("n") > F.col("before")).alias("opens"), F.explode(
        F.sequence(F.least("n", "before") + 1, F.greatest("n", "before"))).alias("point_no"))
    after = F.lead("fetched_at").over(Window.partitionBy("UUID", "point_no").orderBy("fetched_at"))
    return points.withColumn("valid_to", after).where("opens").select(
        "UUID", "point_no", F.concat_ws("-", "UUID", F.col("point_no").cast("string")).alias("source_evse_id"),
        F.col("fetched_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def silver_evse_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of the charge points as a table and return it."""
    create_namespace(spark, HISTORY_NAMESPACE)
    return table_overwrite(point_versions(_snapshots(spark, root)), f"{HISTORY_NAMESPACE}.evse_versions")
