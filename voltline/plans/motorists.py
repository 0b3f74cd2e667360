"""What drivers of electric cars ask of the site data: prices, and how far fast chargers take them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.text import strip_space
from voltline.operators.geo import valid_coordinates
from voltline.operators.keys import latest_site_records
from voltline.operators.reach import fewest_hops
from voltline.session import read_table

FAST_DC_KW = 50
RANGE_KM = 250.0

# --- prices ----------------------------------------------------------------------------

_SIGN = "[$€£]"
_NUMBER = "[0-9](?:[0-9.,]*[0-9])?"
#: A number with a currency sign before it or, failing that, after it.  The sign after it stays in the text,
#: as it may belong to the next number too.
_AMOUNT = rf"(?U)({_SIGN})\s*({_NUMBER})|({_NUMBER})(?=\s*({_SIGN}))"
_UNIT = r"(?iU)\b(kWh|hour|session)\b"
_MARK, _PART = "\u0001", "\u0002"


def amounts(text: Column) -> Column:
    """The amounts of money in a text, in order: ``sign``, ``value`` and ``unit`` (kwh, hour, session or null).

    The last point or comma of a number is its decimal sign.  Its unit is the first one named before the next amount.
    """
    clean = F.translate(text, _MARK + _PART, "\u0003\u0003")
    marked = F.regexp_replace(clean, _AMOUNT, f"{_MARK}$1$4{_PART}$2$3{_PART}")
    pieces = F.transform(F.filter(F.split(marked, _MARK), lambda p: p.contains(_PART)), lambda p: F.split(p, _PART))
    digits = lambda p: F.translate(F.regexp_replace(p[1], r"[.,](?=[0-9]*$)", "d"), ".,", "")
    return F.transform(pieces, lambda p: F.struct(
        p[0].alias("sign"), F.translate(digits(p), "d", ".").try_cast("double").alias("value"),
        F.nullif(F.lower(F.regexp_extract(p[2], _UNIT, 1)), F.lit("")).alias("unit")))


def tariffs(snapshots: DataFrame) -> DataFrame:
    """Each site's latest price text as numbers; what the text doesn't state is null."""
    latest = latest_site_records(snapshots, "UsageCost").withColumn("amounts", amounts(F.col("UsageCost")))
    first = lambda unit: F.get(F.filter("amounts", lambda a: a["unit"] == unit), F.lit(0))["value"]
    return latest.select(
        "ID", F.get("amounts", F.lit(0))["sign"].alias("currency"), first("kwh").alias("price_per_kwh"),
        first("hour").alias("price_per_hour"), first("session").alias("session_fee"),
        (F.lower(strip_space("UsageCost")) == "free").alias("is_free"))


def site_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Comparable prices of every site, read from the free text of its latest record."""
    return tariffs(read_table(spark, root, "poi_snapshots"))


# --- reach -----------------------------------------------------------------------------

def fast_sites(snapshots: DataFrame) -> DataFrame:
    """``ID``, ``lat`` and ``lon`` of the sites with a fast DC plug and usable coordinates, by their latest records."""
    fast = F.exists("Connections", lambda c: (c["CurrentType"]["Title"] == "DC") & (c["PowerKW"] >= FAST_DC_KW))
    latest = latest_site_records(snapshots, F.col("AddressInfo.Latitude").alias("lat"), F.col("AddressInfo.Longitude").alias("lon"),
                                 F.coalesce(fast, F.lit(False)).alias("fast"))
    return latest.where(F.col("fast") & valid_coordinates("lat", "lon")).select("ID", "lat", "lon")


def reach_on_fast_chargers(snapshots: DataFrame, start_id: int | None = None, range_km: float = RANGE_KM) -> DataFrame:
    """The fewest drives of at most ``range_km`` from ``start_id`` (the lowest ID if none is given) to each fast site."""
    sites = fast_sites(snapshots).checkpoint(eager=True)
    start = sites.agg(F.min("ID")).first()[0] if start_id is None else start_id
    return fewest_hops(sites, -1 if start is None else start, range_km).withColumnRenamed("hops", "drives")


def fast_charge_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many drives on fast chargers alone lead from the site with the lowest ID to every other that can be reached."""
    return reach_on_fast_chargers(read_table(spark, root, "poi_snapshots"))
