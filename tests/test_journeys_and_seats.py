"""Journeys, seat matching, double duty, shared accounts and traveller names on small made-up data against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from permway.operators import accounts, capacity, graph, journeys
from permway.sources.schemas import SCHEMAS
from permway.sources.tables import Tables

DAY = dt.datetime(2026, 4, 10)


def feed(spark, name, rows):
    """Rows given as dictionaries; fields left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])


def clock(minutes):
    return f"{minutes // 60 % 24:02d}:{minutes % 60:02d}:00"


def timetable(spark, rng):
    """Routes with times past midnight, runs on three days, and every ride as (run's route, from, leaves, to, arrives)."""
    stations, routes, runs, rides = "ABCDEFGHIJ", [], [], []
    for r in range(7):
        path, at, stops, times = rng.sample(stations, rng.randrange(2, 6)), rng.randrange(1440), [], []
        start = at
        for i, s in enumerate(path):
            arrives = at if i else None
            at += rng.randrange(0, 20) if i else 0
            leaves = at if i < len(path) - 1 else None
            stops.append((s, i + 1, None if arrives is None else clock(arrives), None if leaves is None else clock(leaves), None, None))
            times.append((s, arrives, leaves))
            at += rng.randrange(20, 500)
        routes.append({"route_id": f"R{r}", "stops": stops})
        for _ in range(rng.randrange(1, 4)):
            begin = DAY + dt.timedelta(minutes=rng.randrange(3 * 1440))
            runs += [{"train_id": f"T{r}", "starting_ts": begin, "route_id": f"R{r}"}] * rng.randrange(1, 3)
            moment = lambda m: begin + dt.timedelta(minutes=m - start)
            rides += [(a, moment(leaves), b, moment(arrives)) for (a, _, leaves), (b, arrives, _) in combinations(times, 2)]
    return Tables(spark, frames={"route": feed(spark, "route", routes), "train_schedule": feed(spark, "train_schedule", runs)}), rides


def plain_journeys(rides, ready):
    found = {}
    for origin in {r[0] for r in rides}:
        best = at = {origin: ready}
        for n in range(1, 12):
            at = dict(best)
            for a, leaves, b, arrives in rides:
                if a in best and best[a] <= leaves and arrives < at.get(b, dt.datetime.max):
                    at[b] = arrives
                    if b != origin:
                        found[origin, b] = arrives, n
            best = at
    return found


@pytest.mark.parametrize("seed", range(4))
def test_journeys_equal_a_plain_search(spark, seed):
    db, rides = timetable(spark, random.Random(seed))
    ready = DAY + dt.timedelta(hours=8)
    got = {(r.from_station_id, r.to_station_id): (r.arrival, r.rides) for r in journeys.fastest_journeys(db, ready).collect()}
    assert got == plain_journeys(rides, ready)
    later = {(r.from_station_id, r.to_station_id): r.arrival for r in journeys.fastest_journeys(db, DAY + dt.timedelta(hours=30)).collect()}
    assert all(k in got and got[k][0] <= arrival for k, arrival in later.items())


def test_free_seats_of_legs_count_only_those_on_board(spark):
    def booking(pnr, a, b, people, coach="S1"):
        return {"pnr": pnr, "schedule_train_id": "T", "schedule_starting_ts": DAY, "boarding_station": a, "destination_station": b,
                "passengers": [(str(i), "T", coach) + (None,) * 5 for i in range(people)]}
    # C is called at twice and counts at its first stop; the last booking but one goes against the route, the last has an unknown coach
    stops = [(s, i, None, None, None, None) for i, s in enumerate("ABCDC", 1)]
    rows = [booking("1", "A", "B", 3), booking("2", "B", "D", 2), booking("3", "C", "D", 1), booking("4", "D", "A", 1), booking("5", "A", "D", 9, "X")]
    db = Tables(spark, frames={
        "tickets": feed(spark, "tickets", rows + rows[:1]), "route": feed(spark, "route", [{"route_id": "R", "stops": stops}]),
        "train": feed(spark, "train", [{"train_id": "T", "coaches": [("S1", None, None, 5), ("S2", None, None, 4)]}]),
        "train_schedule": feed(spark, "train_schedule", [{"train_id": "T", "starting_ts": DAY, "route_id": "R"}] * 2)})
    got = {(r.coach_code, r.boarding_station + r.destination_station): (r.booked_seats, r.free_seats) for r in capacity.leg_seat_availability(db).collect()}
    booked = {"AB": 4, "AC": 6, "AD": 7, "BC": 3, "BD": 4, "CD": 4}
    assert got == {("S1", leg): (n, 5 - n) for leg, n in booked.items()} | {("S2", leg): (0, 4) for leg in booked}


def test_accounts_are_grouped_through_chains_of_contacts(spark):
    rows = [("a", "1", "x@m"), ("b", "1", "y@m"), ("c", "2", "Y@M"), ("d", "2", "z@m"), ("e", "3", "w@m"), ("f", "", ""), ("g", "", ""), ("h", None, "q@m"), ("i", None, "Q@m")]
    users = feed(spark, "registered_user", [{"user_id": u, "phone": p, "email": e} for u, p, e in rows] * 2)
    got = {tuple(r) for r in accounts.duplicate_accounts(Tables(spark, frames={"registered_user": users})).collect()}
    assert got == {*((u, "a", 4) for u in "abcd"), ("h", "h", 2), ("i", "h", 2)}


def test_names_one_letter_apart_match(spark):
    born = dt.date(1990, 1, 1)
    names = ["Zoë Ray", "zoe  ray", "Zoe Rays", "Zoe Rax", "Zeo Ray", " ", "́", "Z", "Zo", "Ömer", "Omar"]
    people = [(None, None, None, None, n, None, born, None) for n in names] + [(None, None, None, None, "Zoe Ray", None, dt.date(1990, 1, 2), None)]
    rows = [{"pnr": str(i), "user_id": f"u{i % 3}", "passengers": [p]} for i, p in enumerate(people)]
    got = {(r.name_a, r.name_b): (r.letters_apart, r.accounts) for r in accounts.traveller_matches(Tables(spark, frames={"tickets": feed(spark, "tickets", rows)})).collect()}
    # in the order of their bytes; Rays and Rax are two letters apart, and Zeo swaps two letters
    assert got == {("Zoë Ray", "zoe  ray"): (0, 2), ("Zoe Rays", "Zoë Ray"): (1, 2), ("Zoe Rays", "zoe  ray"): (1, 2), ("Zoe Rax", "Zoë Ray"): (1, 1),
                   ("Zoe Rax", "zoe  ray"): (1, 2), ("Z", "Zo"): (1, 2), ("Omar", "Ömer"): (1, 2)}
