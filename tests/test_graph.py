"""Graph jobs against recursive SQL, and their laws on a hand-made network."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from compare import assert_same_rows
from conftest import data_dir, duck_views
from permway.operators import graph
from permway.sources.schemas import SCHEMAS
from permway.sources.tables import Tables, open_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_jobs_match_recursive_sql(spark, folder):
    db = open_tables(spark, data_dir(folder))
    con = duck_views(data_dir(folder))
    assert_same_rows(graph.network_components(db), con, graph.NETWORK_COMPONENTS_SQL)
    assert_same_rows(graph.station_reachability(db), con, graph.STATION_REACHABILITY_SQL)
    assert_same_rows(graph.critical_stations(db), con, graph.CRITICAL_STATIONS_SQL)


def _network(spark, routes, stations):
    def stop(sid, order):
        return Row(station_id=sid, visiting_order=order, arrival_time=None, departure_time=None,
                   halt_time=None, distance_from_source=None)
    route = spark.createDataFrame(
        [Row(route_id=r, route_name=r, total_distance=None,
             stops=[stop(s, i + 1) for i, s in enumerate(seq)]) for r, seq in routes.items()],
        SCHEMAS["route"])
    station = spark.createDataFrame(
        [tuple([s] + [None] * 4 + ["D"] + [None] * 5) for s in stations], SCHEMAS["station"])
    return Tables(spark, frames={"route": route, "station": station})


def test_reachability_counts_transfers(spark):
    # A-B-C on one line, C-D on another, D-A on a third; E stands alone.
    db = _network(spark, {"r1": ["A", "B", "C"], "r2": ["C", "D"], "r3": ["D", "A"]},
                  ["A", "B", "C", "D", "E"])
    got = {(r.from_station_id, r.to_station_id): r.min_trips
           for r in graph.station_reachability(db).collect()}
    assert got[("A", "C")] == 1 and got[("A", "D")] == 2 and got[("C", "A")] == 2
    assert got[("B", "A")] == 3 and ("E", "A") not in got and ("A", "E") not in got


def test_components_name_by_smallest_station(spark):
    db = _network(spark, {"r1": ["C", "B"], "r2": ["D", "E", "F"]}, ["A", "B", "C", "D", "E", "F", "G"])
    got = {r.station_id: (r.component_id, r.component_size)
           for r in graph.network_components(db).collect()}
    assert got == {"A": ("A", 1), "B": ("B", 2), "C": ("B", 2), "D": ("D", 3), "E": ("D", 3),
                   "F": ("D", 3), "G": ("G", 1)}


def _split_by(links, closed):
    """Sizes of the parts that closing a station leaves of its part of the network, by plain search."""
    seen, sizes = {closed}, []
    for start in sorted(links[closed]):
        found, open_ends = 0, [start] if start not in seen else []
        seen.add(start)
        while open_ends:
            found += 1
            new = links[open_ends.pop()] - seen
            seen |= new
            open_ends += new
        sizes += [found] if found else []
    return sizes


def test_critical_stations_equal_closing_each_in_turn(spark):
    pick = random.Random(1)
    # loose chains and circles, a station listed twice in a row, a line of nine stops, one of two, and one stop alone
    routes = {f"r{i}": [f"S{pick.randrange(70):02d}" for _ in range(pick.randint(2, 4))] for i in range(32)}
    routes |= {"line": [f"L{i}" for i in range(9)], "circle": ["C1", "C2", "C3", "C1"], "spur": ["C3", "C3", "D"],
               "two": ["X", "Y"], "back": ["Y", "X"], "one": ["Z"]}
    links = {}
    for stops in routes.values():
        for a, b in zip(stops, stops[1:]):
            if a != b:
                links.setdefault(a, set()).add(b)
                links.setdefault(b, set()).add(a)
    parts = {s: _split_by(links, s) for s in links}
    expected = {(s, len(p), sum(p) - max(p)) for s, p in parts.items() if len(p) > 1}
    got = graph.critical_stations(_network(spark, routes, ["E"])).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_routes_no_critical_stations(spark):
    assert graph.critical_stations(_network(spark, {}, ["A"])).isEmpty()
