"""Small hand-built inputs.  All site, operator and address values are made up for the tests."""

from __future__ import annotations

import json
import os

# Six sites: planned/active, missing point counts, zero points, empty plug list,
# a plug without power, a Canadian site outside every zone, a site without coordinates.
SIX_SITES = [
    {"ID": 1, "UUID": "A", "NumberOfPoints": 2, "DatePlanned": "2024-03-31T23:30:00Z",
     "StatusType": {"Title": "Planned For Future Date"}, "OperatorInfo": {"Title": "Volt"},
     "AddressInfo": {"ID": 101, "AddressLine1": "1 Main St", "AddressLine2": "Lot B",
                     "Town": "Austin", "StateOrProvince": "TX", "Postcode": "78701",
                     "Country": {"ISOCode": "US"}, "Latitude": 30.27, "Longitude": -97.74},
     "Connections": [{"ID": 11, "ConnectionType": {"Title": "Type 1"},
                      "CurrentType": {"Title": "AC (Single-Phase)"}, "Voltage": 240, "Amps": 30,
                      "PowerKW": 7.0},
                     {"ID": 12, "CurrentType": {"Title": "DC"}, "PowerKW": 50.0}]},
    {"ID": 2, "UUID": "B", "StatusType": {"Title": "Operational"},
     "OperatorInfo": {"Title": "Volt"},
     "AddressInfo": {"ID": 102, "AddressLine1": "2 Oak Ave", "Town": "Austin",
                     "StateOrProvince": "TX", "Country": {"ISOCode": "US"}, "Latitude": 30.3,
                     "Longitude": -97.7},
     "Connections": [{"ID": 21, "CurrentType": {"Title": "AC (Three-Phase)"}, "PowerKW": 22.0}]},
    {"ID": 3, "UUID": "C", "NumberOfPoints": 1, "DatePlanned": "2024-03-02T00:00:00Z",
     "AddressInfo": {"ID": 103, "AddressLine1": "3 Pine Rd", "Town": "Reno",
                     "StateOrProvince": "NV", "Country": {"ISOCode": "US"}, "Latitude": 39.53,
                     "Longitude": -119.81},
     "Connections": [{"ID": 31}, {"ID": 32, "CurrentType": {"Title": "DC"}, "PowerKW": 150.0}]},
    {"ID": 4, "UUID": "D", "NumberOfPoints": 1, "DatePlanned": "2024-05-10T00:00:00Z",
     "OperatorInfo": {"Title": "Amp"},
     "AddressInfo": {"ID": 104, "AddressLine1": "4 Elm St", "Town": "Reno",
                     "StateOrProvince": "NV", "Country": {"ISOCode": "US"}},
     "Connections": []},
    {"ID": 5, "UUID": "E", "NumberOfPoints": 0, "OperatorInfo": {"Title": "Amp"},
     "AddressInfo": {"ID": 105, "AddressLine1": "5 Ash Ct", "Town": "Reno",
                     "StateOrProvince": "NV", "Country": {"ISOCode": "US"}, "Latitude": 39.5,
                     "Longitude": -119.8},
     "Connections": [{"ID": 51, "CurrentType": {"Title": "DC"}, "PowerKW": 7.01}]},
    {"ID": 6, "UUID": "F", "NumberOfPoints": 1, "OperatorInfo": {"Title": "Nord"},
     "AddressInfo": {"ID": 106, "AddressLine1": "6 Bow Tr", "Town": "Calgary",
                     "StateOrProvince": "AB", "Country": {"ISOCode": "CA"}, "Latitude": 51.05,
                     "Longitude": -114.07},
     "Connections": [{"ID": 61, "CurrentType": {"Title": "DC"}, "PowerKW": 100.0}]},
]

# Four rectangular zones over latitude 24..50, west to east.
ZONE_EDGES = [-125.0, -114.005, -102.005, -86.005, -66.0]
ZONE_NAMES = ["America/Los_Angeles", "America/Denver", "America/Chicago", "America/New_York"]


def snapshot_schema(spark, data_dir):
    """The nested site-record schema of the input tables."""
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "poi_snapshots.parquet")).schema


def records(spark, data_dir, rows, fetch_id=1, fetched_at="2024-06-01 00:00:00", folder=None):
    """Site records as a DataFrame with the input schema (omitted fields are null)."""
    lines = [json.dumps({**r, "fetch_id": fetch_id, "fetched_at": fetched_at.replace(" ", "T")})
             for r in rows]
    path = os.path.join(folder, f"records-{fetch_id}.json")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return spark.read.schema(snapshot_schema(spark, data_dir)).json(path)


def zones(spark):
    rows = []
    for i, name in enumerate(ZONE_NAMES):
        w, e = ZONE_EDGES[i], ZONE_EDGES[i + 1]
        ring = [(w, 24.0), (e, 24.0), (e, 50.0), (w, 50.0), (w, 24.0)]
        rows.append((i + 1, name, i + 1, [{"lon": x, "lat": y} for x, y in ring]))
    return spark.createDataFrame(
        rows, "ring_id long, tzid string, polygon_id long, ring array<struct<lon:double,lat:double>>")
