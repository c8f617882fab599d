"""Network graph jobs: fewest trains between stations, connected parts, and stations that hold them together.

All are iterative: a driver loop runs one distributed step per round and
stops when a round changes nothing.  State between rounds is checkpointed
to the session's checkpoint folder so lineage stays short and a lost
executor only recomputes the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permway.plans import frames
from permway.plans.frames import Tables
from permway.session import work_root


def _stops(db: Tables) -> DataFrame:
    return (frames.stops(db, ["route_id"]).select("route_id", "station_id", "visiting_order")
            .where(F.col("station_id").isNotNull() & F.col("visiting_order").isNotNull())
            .distinct())


def station_reachability(db: Tables) -> DataFrame:
    """Fewest rides between every ordered pair of stations on the route network.

    A ride goes from a stop to any later stop of the same route.  Breadth
    first from all stations at once: for each (origin, route) only the
    earliest boarding stop matters, so a round joins the frontier to the
    routes through it, keeps the earliest boarding order per origin and
    route, and emits the later stops not reached before.
    """
    work_root(db["route"].sparkSession)
    stops = _stops(db).checkpoint()
    stations = stops.select("station_id").distinct()
    frontier = stations.select(F.col("station_id").alias("origin"), "station_id").checkpoint()
    # Each level is checkpointed once when found; reached is their union, never rewritten.
    levels = [frontier.withColumn("trips", F.lit(0))]
    level = 0
    while True:
        level += 1
        reached = reduce(DataFrame.unionByName, levels)
        boarding = (frontier.join(stops, "station_id")
                    .groupBy("origin", "route_id").agg(F.min("visiting_order").alias("board")))
        later = (boarding.join(stops.withColumnRenamed("visiting_order", "order"), "route_id")
                 .where(F.col("order") > F.col("board")).select("origin", "station_id").distinct())
        new = later.join(reached, ["origin", "station_id"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        levels.append(new.withColumn("trips", F.lit(level)))
        frontier = new
    reached = reduce(DataFrame.unionByName, levels)
    return (reached.where(F.col("origin") != F.col("station_id"))
            .select(F.col("origin").alias("from_station_id"),
                    F.col("station_id").alias("to_station_id"),
                    F.col("trips").cast("int").alias("min_trips")))


def _links(db: Tables) -> DataFrame:
    """Consecutive stops of every route, both directions, built inside each row."""
    ordered = F.array_sort(F.transform("stops", lambda s: F.struct(
        s["visiting_order"].alias("o"), s["station_id"].alias("s"))))
    r = db["route"].select(ordered.alias("st")).where(F.size("st") >= 2)
    pairs = r.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("st") - 1),
                                           lambda i: F.struct(F.col("st")[i - 1]["s"].alias("a"),
                                                              F.col("st")[i]["s"].alias("b"))))
                     .alias("p")).select("p.a", "p.b")
    pairs = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return (pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))).distinct())


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label) for ``nodes`` (node); parts joined by ``links`` (u, v, in both directions) share their smallest node.

    Minimum-label propagation with pointer jumping: every round a node takes
    the smallest label among itself and its neighbours, then the label of its
    label, which roughly halves the remaining distance each round.
    """
    work_root(nodes.sparkSession)
    links = links.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        pushed = (links.join(labels.withColumnRenamed("node", "u"), "u")
                  .select(F.col("v").alias("node"), "label"))
        hooked = labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (hooked.join(hooked.select(F.col("node").alias("label"),
                                            F.col("label").alias("label2")), "label", "left")
                  .select("node", F.least("label", F.coalesce("label2", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")))
        labels = jumped
        if changed.isEmpty():
            return labels


def network_components(db: Tables) -> DataFrame:
    """Connected parts of the network; each named by its smallest station_id."""
    nodes = (db["station"].select("station_id")
             .unionByName(frames.stops(db, ["route_id"]).select("station_id"))
             .where(F.col("station_id").isNotNull()).distinct())
    labels = connected(nodes.withColumnRenamed("station_id", "node"), _links(db))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("station_id"), F.col("label").alias("component_id"),
                    "component_size"))


def _spanning_tree(labels: DataFrame, links: DataFrame) -> DataFrame:
    """(node, parent) of a shortest-path tree in every part; its root, the node that names the part, has none.

    Every round reaches the next ring of nodes, so there are as many rounds as
    links on the longest shortest path from a root.
    """
    rings = [labels.where("node = label").select("node", F.lit(None).cast("string").alias("parent")).checkpoint()]
    seen = last = rings[0]
    while True:
        found = links.join(last.select(F.col("node").alias("u")), "u").groupBy(F.col("v").alias("node")).agg(F.min("u").alias("parent"))
        # a neighbour of a ring lies in it, in the ring before or in the next one
        last = found.join(seen.select("node"), "node", "left_anti").checkpoint()
        if last.isEmpty():
            return reduce(DataFrame.unionByName, rings).checkpoint()
        seen = rings[-1].unionByName(last)
        rings.append(last)


def _ancestors(tree: DataFrame) -> list[DataFrame]:
    """(node, up) tables leading 1, 2, 4, ... steps towards the root, as far as any node has such an ancestor."""
    steps = [tree.where("parent IS NOT NULL").select("node", F.col("parent").alias("up")).checkpoint()]
    while not steps[-1].isEmpty():
        further = steps[-1].select(F.col("node").alias("up"), F.col("up").alias("top"))
        steps.append(steps[-1].join(further, "up").select("node", F.col("top").alias("up")).checkpoint())
    return steps[:-1]


def _over_subtrees(values: DataFrame, steps: list[DataFrame], **folds) -> DataFrame:
    """``values`` (node and the columns named in ``folds``), each folded over the node and all below it.

    After k steps a node's value covers the 2^k levels from it downwards; the
    next step adds the values of the nodes 2^k levels below.
    """
    for step in steps:
        below = step.join(values, "node").drop("node").withColumnRenamed("up", "node")
        values = values.unionByName(below).groupBy("node").agg(*[fold(c).alias(c) for c, fold in folds.items()]).checkpoint()
    return values


def critical_stations(db: Tables) -> DataFrame:
    """Stations whose closure splits their part of the network, with the number of parts left and of stations cut off.

    No station is closed for a trial.  A spanning tree is numbered so that
    everything below a node has the numbers that follow its own.  Links
    beside the tree then tell which neighbouring tree links lie on a common
    circle; those form blocks, which stay in one piece whichever station
    closes.  A closed station leaves one part for each block that it is in,
    and subtree sizes give the size of each part.  Rounds grow with the
    longest shortest path, and no step holds more than a station's own links.
    """
    links = _links(db).checkpoint()
    labels = connected(links.select(F.col("u").alias("node")).distinct(), links)
    tree = _spanning_tree(labels, links)
    steps = _ancestors(tree)
    sizes = _over_subtrees(tree.select("node", F.lit(1).cast("bigint").alias("size")), steps, size=F.sum)

    # a node's number: one more than its parent's, plus the sizes of the siblings before it
    before = F.sum("size").over(Window.partitionBy("parent").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    places = tree.where("parent IS NOT NULL").join(sizes, "node").select("node", (before + 1).alias("number"))
    places = places.unionByName(tree.where("parent IS NULL").select("node", F.lit(0).cast("bigint").alias("number"))).checkpoint()
    for step in steps:
        above = step.join(places.withColumnRenamed("node", "up"), "up").select("node", F.col("number").alias("more"))
        places = places.join(above, "node", "left").select("node", (F.col("number") + F.coalesce("more", F.lit(0))).alias("number")).checkpoint()

    reach = (links.join(places.withColumnRenamed("node", "v"), "v").groupBy(F.col("u").alias("node"))
             .agg(F.min("number").alias("low"), F.max("number").alias("high")))
    reach = _over_subtrees(reach, steps, low=F.min, high=F.max)
    nodes = tree.join(sizes, "node").join(places, "node").join(reach, "node").checkpoint()

    # tree links are named by their lower node; those on a common circle get connected
    parents = nodes.where("parent IS NOT NULL").select(F.col("node").alias("parent"), F.col("number").alias("first"), (F.col("number") + F.col("size")).alias("end"))
    upward = nodes.select("node", "parent", "low", "high").join(parents, "parent").where("low < first OR high >= end").select(F.col("node").alias("u"), F.col("parent").alias("v"))
    in_tree = tree.where("parent IS NOT NULL").select(F.col("node").alias("u"), F.col("parent").alias("v"))
    beside = links.join(in_tree, ["u", "v"], "left_anti").join(in_tree.toDF("v", "u"), ["u", "v"], "left_anti")
    circles = beside.unionByName(upward).unionByName(upward.select(F.col("v").alias("u"), F.col("u").alias("v")))
    blocks = connected(in_tree.select(F.col("u").alias("node")), circles).withColumnRenamed("label", "block")

    # below a station, one part for each block; those in the block that leads upwards belong to the rest
    down = nodes.join(blocks, "node").groupBy(F.col("parent").alias("node"), "block").agg(F.sum("size").alias("part"))
    apart = (down.join(blocks.withColumnRenamed("block", "up_block"), "node", "left").where("up_block IS NULL OR block <> up_block")
             .groupBy("node").agg(F.count(F.lit(1)).alias("below"), F.sum("part").alias("cut"), F.max("part").alias("largest")))
    whole = nodes.where("parent IS NULL").select(F.col("node").alias("label"), F.col("size").alias("total"))
    rest = F.col("total") - 1 - F.col("cut")
    return (apart.join(labels, "node").join(whole, "label")
            .select(F.col("node").alias("station_id"), (F.col("below") + F.when(rest > 0, 1).otherwise(0)).alias("parts"),
                    (F.col("total") - 1 - F.greatest("largest", rest)).alias("cut_off"))
            .where("parts >= 2"))


NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE st AS (SELECT route_id, unnest(stops) AS s FROM route),
o AS (SELECT route_id, s.station_id AS station_id,
             lead(s.station_id) OVER (PARTITION BY route_id ORDER BY s.visiting_order) AS nxt FROM st),
e AS (SELECT station_id AS u, nxt AS v FROM o WHERE nxt IS NOT NULL AND station_id IS NOT NULL AND nxt <> station_id
      UNION SELECT nxt, station_id FROM o WHERE nxt IS NOT NULL AND station_id IS NOT NULL AND nxt <> station_id),
n AS (SELECT station_id FROM station UNION SELECT s.station_id FROM st WHERE s.station_id IS NOT NULL),
walk(node, reach) AS (SELECT station_id, station_id FROM n
                      UNION SELECT w.node, e.v FROM walk w JOIN e ON e.u = w.reach),
c AS (SELECT node, min(reach COLLATE C) AS component_id FROM walk GROUP BY node)
SELECT node AS station_id, component_id, (count(*) OVER (PARTITION BY component_id))::BIGINT AS component_size
FROM c
"""

STATION_REACHABILITY_SQL = """
WITH RECURSIVE st AS (SELECT route_id, s.station_id AS station_id, s.visiting_order AS o
                      FROM (SELECT route_id, unnest(stops) AS s FROM route)
                      WHERE s.station_id IS NOT NULL AND s.visiting_order IS NOT NULL),
ride AS (SELECT DISTINCT a.station_id AS x, b.station_id AS y FROM st a JOIN st b
         ON a.route_id = b.route_id AND b.o > a.o),
bfs(origin, station_id, trips) AS (
    SELECT DISTINCT station_id, station_id, 0 FROM st
    UNION
    SELECT b.origin, r.y, b.trips + 1 FROM bfs b JOIN ride r ON r.x = b.station_id
    WHERE b.trips < (SELECT count(*) FROM route))
SELECT origin AS from_station_id, station_id AS to_station_id, min(trips)::INTEGER AS min_trips
FROM bfs WHERE origin <> station_id GROUP BY ALL
"""

CRITICAL_STATIONS_SQL = """
WITH RECURSIVE o AS (SELECT s.station_id AS u, lead(s.station_id) OVER (PARTITION BY route_id ORDER BY s.visiting_order) AS v
                     FROM (SELECT route_id, unnest(stops) AS s FROM route)),
e AS (SELECT u, v FROM o WHERE u <> v UNION SELECT v, u FROM o WHERE u <> v),
n AS (SELECT DISTINCT u AS node FROM e),
whole(node, reach) AS (SELECT node, node FROM n UNION SELECT w.node, e.v FROM whole w JOIN e ON e.u = w.reach),
walk(closed, node, reach) AS (SELECT w.node, w.reach, w.reach FROM whole w WHERE w.node <> w.reach
                              UNION SELECT w.closed, w.node, e.v FROM walk w JOIN e ON e.u = w.reach WHERE e.v <> w.closed),
part AS (SELECT closed, name, count(*) AS size
         FROM (SELECT closed, node, min(reach COLLATE C) AS name FROM walk GROUP BY ALL) GROUP BY ALL)
SELECT closed AS station_id, count(*)::BIGINT AS parts, (sum(size) - max(size))::BIGINT AS cut_off
FROM part GROUP BY closed HAVING count(*) >= 2
"""
