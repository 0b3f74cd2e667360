"""The network jobs on a few hand-written records.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import records
from voltline.plans import network


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _runs(spark, data_dir, scratch, *runs):
    """Records of several runs: (fetched_at, rows) each."""
    frames = [records(spark, data_dir, rows, i + 1, at, scratch) for i, (at, rows) in enumerate(runs)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_addresses_get_one_spelling(spark, data_dir, scratch):
    site = lambda i, country, state, code, town: {"ID": i, "AddressInfo": {
        "Country": {"ISOCode": country}, "StateOrProvince": state, "Postcode": code, "Town": town}}
    rows = _runs(spark, data_dir, scratch, ("2024-06-01 00:00:00", [
        site(1, "us", " california\t", "94105-1234", "San  Francisco "), site(2, "US", "ca ", "9410", "  "),
        site(3, "CA", " Ontario ", "K1A 0B1", None), site(4, None, "tx", "78701", "Austin"),
        {"ID": 5}]))
    found = {r["ID"]: tuple(r)[1:] for r in network.standard_addresses(rows).collect()}
    assert found == {1: ("US", "CA", "San Francisco", "94105"), 2: ("US", "CA", None, None),
                     3: ("CA", "Ontario", None, "K1A 0B1"), 4: (None, "tx", "Austin", "78701"),
                     5: (None, None, None, None)}


def test_points_that_go_and_return_have_two_versions(spark, data_dir, scratch):
    site = lambda n: [{"ID": 1, "UUID": "A", "NumberOfPoints": n}]
    # The last run landed late: it was fetched between the first two.
    rows = _runs(spark, data_dir, scratch, ("2024-01-01 00:00:00", site(2)), ("2024-03-01 00:00:00", site(3)),
                 ("2024-04-01 00:00:00", site(-1)), ("2024-02-01 00:00:00", site(None)))
    found = {(r["point_no"], f"{r['valid_from']:%m}", r["valid_to"] and f"{r['valid_to']:%m}", r["is_current"])
             for r in network.point_versions(rows).collect()}
    assert found == {(1, "01", "04", False), (2, "01", "02", False), (2, "03", "04", False), (3, "03", "04", False)}


def test_growth_follows_fetch_time(spark, data_dir, scratch):
    site = lambda i, operator, plugs: {"ID": i, "OperatorInfo": {"ID": operator}, "StatusType": {"IsOperational": True},
                                       "Connections": [{"ID": p, "CurrentType": {"Title": "DC"}} for p in plugs]}
    rows = _runs(spark, data_dir, scratch, ("2024-01-01 00:00:00", [site(1, 7, [1, 1, 2])]),
                 ("2024-03-01 00:00:00", [site(1, 8, [1])]), ("2024-02-01 00:00:00", [site(2, 7, [])]))
    found = [tuple(r)[1:] for r in network.growth(rows).orderBy("as_of").collect()]
    assert found == [(1, 1, 1, 2, 2), (2, 2, 1, 2, 2), (2, 2, 2, 1, 1)]


def test_availability_splits_records_at_month_ends(spark, data_dir, scratch):
    site = lambda up: [{"ID": 1, "OperatorInfo": {"ID": 7}, "StatusType": {"IsOperational": up, "Title": "x"}}]
    rows = _runs(spark, data_dir, scratch, ("2024-01-31 00:00:00", site(True)), ("2024-02-02 00:00:00", site(False)),
                 ("2024-02-03 00:00:00", site(None)))
    found = [tuple(r) for r in network.availability(rows).orderBy("month").collect()]
    assert found == [(7, dt.date(2024, 1, 1), 1, 24.0, 0.0, 0.0, 1.0), (7, dt.date(2024, 2, 1), 1, 24.0, 24.0, 0.0, 0.5)]


def test_plug_status_is_the_one_known_at_the_end_of_the_day(spark, data_dir, scratch):
    site = lambda title: [{"ID": 1, "Connections": [{"ID": 5, "StatusType": {"Title": title}}]}]
    rows = _runs(spark, data_dir, scratch, ("2024-01-02 00:00:00", site("old")), ("2024-01-03 00:00:00", site("new")))
    events = spark.createDataFrame(
        [(1, 5, _at("2024-01-01 10:00"), True), (2, 5, _at("2024-01-02 10:00"), False), (2, 5, _at("2024-01-02 10:00"), False),
         (3, 5, _at("2024-01-03 10:00"), None), (4, None, _at("2024-01-03 10:00"), True), (5, 5, None, True)],
        "checkin_id long, connection_id long, created_at timestamp, is_positive boolean")
    found = [(r["checkins"], r["failure_share"], r["plug_status"]) for r in network.plug_days(events, rows).orderBy("day").collect()]
    assert found == [(1, 0.0, None), (1, 1.0, "old"), (1, None, "new")]
