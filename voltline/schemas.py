"""Typed schemas of the silver tables and a helper that conforms a DataFrame to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

_TYPES = {"INT": IntegerType(), "BIGINT": LongType(), "STRING": StringType(),
          "DOUBLE": DoubleType(), "TIMESTAMP": TimestampType(), "DATE": DateType(),
          "BOOLEAN": BooleanType(), "DECIMAL(7,2)": DecimalType(7, 2)}


def _ddl(text: str) -> StructType:
    """Schema from 'name TYPE, ...' text of flat columns (no session needed)."""
    fields = []
    for part in text.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)


LOCATION_SCHEMA = _ddl(
    "location_id INT, operator_location_id STRING, source_location_id STRING, "
    "location_type STRING, location_sub_type STRING, name STRING, country_code STRING, "
    "address STRING, city STRING, county STRING, postal_code STRING, latitude DOUBLE, "
    "longitude DOUBLE, timezone STRING, status STRING, operator STRING, owning_company STRING, "
    "source STRING, created TIMESTAMP, modified TIMESTAMP, processed TIMESTAMP, "
    "commissioned DATE, decommissioned DATE")

EVSE_SCHEMA = _ddl(
    "evse_id INT, location_id INT, source STRING, source_evse_id STRING, "
    "operator_evse_id STRING, ocpi_evse_id STRING, chargepoint_id STRING, manufacturer STRING, "
    "model STRING, latitude DOUBLE, longitude DOUBLE, created TIMESTAMP, modified TIMESTAMP, "
    "processed TIMESTAMP, commissioned DATE, decommissioned DATE")

CONNECTOR_SCHEMA = _ddl(
    "connector_id BIGINT, evse_id INT, source STRING, source_connector_id STRING, "
    "operator_connector_id STRING, ocpi_connector_id STRING, connector_type STRING, "
    "power_type STRING, phase INT, voltage INT, amperage INT, power_kw DECIMAL(7,2), "
    "created TIMESTAMP, modified TIMESTAMP, processed TIMESTAMP")

CHECKIN_COLUMNS = ["checkin_id", "poi_id", "connection_id", "user_ref", "comment_type",
                   "checkin_status", "is_positive", "rating", "comment", "created_at",
                   "received_at"]

#: A site record as the API delivers it.
SITE_RECORD = """ID BIGINT, UUID STRING, DataProviderID BIGINT,
OperatorInfo STRUCT<ID: BIGINT, Title: STRING, WebsiteURL: STRING, IsPrivateIndividual: BOOLEAN>,
UsageType STRUCT<ID: BIGINT, Title: STRING, IsPayAtLocation: BOOLEAN, IsMembershipRequired: BOOLEAN>,
UsageCost STRING,
AddressInfo STRUCT<ID: BIGINT, Title: STRING, AddressLine1: STRING, AddressLine2: STRING, Town: STRING,
  StateOrProvince: STRING, Postcode: STRING, Country: STRUCT<ID: BIGINT, ISOCode: STRING, Title: STRING>,
  Latitude: DOUBLE, Longitude: DOUBLE, AccessComments: STRING>,
Connections ARRAY<STRUCT<ID: BIGINT, ConnectionTypeID: BIGINT,
  ConnectionType: STRUCT<ID: BIGINT, Title: STRING, FormalName: STRING>, CurrentTypeID: BIGINT,
  CurrentType: STRUCT<ID: BIGINT, Title: STRING>, Level: STRUCT<ID: BIGINT, Title: STRING, IsFastChargeCapable: BOOLEAN>,
  StatusType: STRUCT<ID: BIGINT, Title: STRING, IsOperational: BOOLEAN>, Amps: BIGINT, Voltage: BIGINT,
  PowerKW: DOUBLE, Quantity: BIGINT, Comments: STRING>>,
NumberOfPoints BIGINT, GeneralComments STRING, DatePlanned STRING, DateLastConfirmed STRING,
StatusType STRUCT<ID: BIGINT, Title: STRING, IsOperational: BOOLEAN>, DateLastStatusUpdate STRING,
DateCreated STRING, IsRecentlyVerified BOOLEAN"""


def conform(df: DataFrame, schema: StructType, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; missing ones are typed nulls.

    The ``extra`` columns follow as they are.

    Casts are explicit (Spark's insert policy would reject e.g. string -> timestamp).
    Narrowing integer casts use ``try_cast`` so an out-of-range value becomes null
    instead of failing the job.
    """
    present = set(df.columns)
    out = []
    for f in schema.fields:
        if f.name in present:
            out.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out, *extra)
