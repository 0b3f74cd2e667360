"""Further reports over the silver tables: shares, rankings, rollups, pivots, trends.

All start from the connector -> EVSE -> location join of
:func:`voltline.plans.reports.connectors_at_locations`.  Windows here run over
already-aggregated rows (per state, per month), never over raw connectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.functions.columns import current_type_class, is_us
from voltline.plans.charging import silver_frames
from voltline.plans.reports import connectors_at_locations, stations_commissioned_over_time
from voltline.plans.silver import SilverTables


def operator_share(t: SilverTables) -> DataFrame:
    """Per (state, operator): connectors and share of the state's connectors."""
    counts = (connectors_at_locations(t).groupBy("county", "operator")
              .agg(F.count(F.lit(1)).alias("connectors")))
    return counts.withColumn("share", F.col("connectors") / F.sum("connectors").over(
        Window.partitionBy("county")))


def top_operators(t: SilverTables, k: int = 3) -> DataFrame:
    """Top ``k`` named operators per state by connectors (ties by name)."""
    counts = (connectors_at_locations(t).where(F.col("operator").isNotNull())
              .groupBy("county", "operator").agg(F.count(F.lit(1)).alias("connectors")))
    w = Window.partitionBy("county").orderBy(F.col("connectors").desc(), F.col("operator").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("county", "rank", "operator", "connectors"))


def rollup_counts(t: SilverTables) -> DataFrame:
    """Connector counts by country, state and city with subtotals and a grand total."""
    rows = connectors_at_locations(t, country=None)
    level = F.lit(3) - (F.grouping("country_code") + F.grouping("county") + F.grouping("city"))
    return (rows.rollup("country_code", "county", "city")
            .agg(F.count(F.lit(1)).alias("connectors"), level.cast("int").alias("level"))
            .select("country_code", "county", "city", "level", "connectors"))


def current_type_columns(t: SilverTables) -> DataFrame:
    """One row per state with AC, DC and Unknown connector counts and their total."""
    rows = connectors_at_locations(t).withColumn("type", current_type_class("power_type"))
    wide = rows.groupBy("county").pivot("type", ["AC", "DC", "Unknown"]).count().fillna(
        0, subset=["AC", "DC", "Unknown"])
    return wide.select("county", F.col("AC").cast("long").alias("ac"),
                       F.col("DC").cast("long").alias("dc"),
                       F.col("Unknown").cast("long").alias("unknown"),
                       (F.col("AC") + F.col("DC") + F.col("Unknown")).cast("long").alias("total"))


def cumulative_by_month(t: SilverTables) -> DataFrame:
    """Monthly commissioning counts with a running total, in month order."""
    monthly = stations_commissioned_over_time(t)
    # One row per month: a global running-sum window over it is small.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("cumulative_count", F.sum("charging_stations_count").over(w))
            .orderBy("month"))


def year_over_year(t: SilverTables) -> DataFrame:
    """US locations commissioned per state and year, with the change on the year before."""
    loc = t.locations.where(is_us("country_code") & F.col("commissioned").isNotNull())
    per_year = loc.groupBy("county", F.year("commissioned").alias("year")).agg(
        F.count(F.lit(1)).alias("stations"))
    prev = per_year.select(F.col("county").alias("p_county"), (F.col("year") + 1).alias("p_year"),
                           F.col("stations").alias("prev_year_stations"))
    joined = per_year.join(prev, per_year["county"].eqNullSafe(prev["p_county"])
                           & (per_year["year"] == prev["p_year"]), "left")
    return joined.select("county", F.col("year").cast("int").alias("year"), "stations",
                         F.coalesce("prev_year_stations", F.lit(0)).alias("prev_year_stations"),
                         (F.col("stations") - F.coalesce("prev_year_stations", F.lit(0)))
                         .alias("change"))


def power_by_connector_type(t: SilverTables) -> DataFrame:
    """Power statistics per connector type over all connectors."""
    kw = F.col("power_kw").cast("double")
    return t.connectors.groupBy("connector_type").agg(
        F.count(F.lit(1)).alias("connectors"), F.count(kw).alias("with_power"),
        F.min(kw).alias("min_kw"), F.max(kw).alias("max_kw"), F.avg(kw).alias("avg_kw"),
        F.stddev_samp(kw).alias("stddev_kw"))


def capacity_by_state(t: SilverTables) -> DataFrame:
    """Installed kW per US state over connectors with a known rating."""
    return connectors_at_locations(t).groupBy("county").agg(
        F.count(F.lit(1)).alias("connectors"), F.count("power_kw").alias("rated"),
        F.sum("power_kw").cast("decimal(17,2)").alias("installed_kw"))


def connectors_per_location(t: SilverTables, country: str = "US") -> DataFrame:
    """Every location of a country with its connector count (0 when none)."""
    per_evse = t.connectors.groupBy("evse_id").agg(F.count(F.lit(1)).alias("n"))
    per_loc = (t.evses.select("evse_id", "location_id").join(per_evse, "evse_id")
               .groupBy("location_id").agg(F.sum("n").alias("n")))
    loc = t.locations.where(is_us("country_code", country)).select("location_id", "timezone")
    return (loc.join(per_loc, "location_id", "left")
            .withColumn("connectors", F.coalesce("n", F.lit(0)).cast("long")).drop("n"))


def site_histogram(t: SilverTables) -> DataFrame:
    """Number of US locations per connector count."""
    return connectors_per_location(t).groupBy("connectors").agg(
        F.count(F.lit(1)).alias("locations"))


def by_timezone(t: SilverTables) -> DataFrame:
    """US locations and their connectors per time zone."""
    return connectors_per_location(t).groupBy("timezone").agg(
        F.count(F.lit(1)).alias("locations"), F.sum("connectors").cast("long").alias("connectors"))


def power_percentiles(t: SilverTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile connector power per US state."""
    kw = F.col("power_kw").cast("double")
    rows = connectors_at_locations(t).where(F.col("power_kw").isNotNull())
    q = F.percentile_approx(kw, [0.5, 0.9], accuracy)
    return (rows.groupBy("county").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("county", "n", F.col("q")[0].alias("p50_kw"), F.col("q")[1].alias("p90_kw")))


def operator_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Market share of each operator within each US state, by connector count."""
    return operator_share(silver_frames(spark, root))


def top_operators_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Top three operators per US state by connector count."""
    return top_operators(silver_frames(spark, root))


def counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Connector counts by country, state and city with every subtotal."""
    return rollup_counts(silver_frames(spark, root))


def current_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """US connector counts per state pivoted into AC, DC and Unknown."""
    return current_type_columns(silver_frames(spark, root))


def cumulative_stations_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Running total of US locations commissioned, by month."""
    return cumulative_by_month(silver_frames(spark, root))


def commissioned_yoy_by_state(spark: SparkSession, root: str) -> DataFrame:
    """US locations commissioned per state and year with year-on-year change."""
    return year_over_year(silver_frames(spark, root))


def power_stats_by_connector_type(spark: SparkSession, root: str) -> DataFrame:
    """Power statistics per connector type."""
    return power_by_connector_type(silver_frames(spark, root))


def power_capacity_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Installed charging power per US state."""
    return capacity_by_state(silver_frames(spark, root))


def connectors_per_site_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of US locations by their number of connectors."""
    return site_histogram(silver_frames(spark, root))


def sites_by_timezone(spark: SparkSession, root: str) -> DataFrame:
    """US locations and their connectors per time zone."""
    return by_timezone(silver_frames(spark, root))


def power_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile connector power per US state."""
    return power_percentiles(silver_frames(spark, root))
