"""Appends, deletes, detaches and key changes that keep the model's references whole.

Every operator returns new tables and a DataFrame of the rows that block
or are rejected; the inputs are never changed.  Deciding whether to apply a
delete or key change takes one small action (are there blockers?); all other
work stays lazy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permway.operators.capacity import generate_seats
from permway.operators.integrity import _not_null_flags, _range_flags, apply_defaults, form_flags, row_digest, type_problems
from permway.sources import rules
from permway.sources.schemas import SCHEMAS
from permway.sources.tables import Tables
from permway.session import stored, work_root

REJECT_COLUMNS = ["table_name", "rule", "target", "row_key"]


def _key_json(table: str, prefix: str = "") -> Column:
    return F.to_json(F.struct(*[F.col(prefix + k).alias(k) for k in rules.PRIMARY_KEYS[table]]))


def _union(frames: list[DataFrame]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def _empty_rejects(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, target string, row_key string")


def _blocked(df: DataFrame, table: str, name: str, lst: str | None, child: list, gone: DataFrame) -> DataFrame:
    """The rows of a table, by primary key, that refer to a value of ``gone`` (some of k0..kn)."""
    refs = _ref_values(df.withColumn("_rid", _key_json(table)), lst, child).join(gone, gone.columns, "left_semi")
    return refs.select(F.lit(table).alias("table_name"), F.lit("blocked_by").alias("rule"), F.lit(name).alias("target"),
                       F.col("_rid").alias("row_key")).distinct()


def _ref_values(df: DataFrame, lst: str | None, child: list) -> DataFrame:
    """(_rid, k0..kn) reference values of each row, exploding a list if needed."""
    if lst is None:
        return df.select("_rid", *[F.col(c).alias(f"k{i}") for i, c in enumerate(child)])
    exploded = df.select("_rid", F.explode(lst).alias("e"))
    return exploded.select("_rid", *[(F.col("e") if c is None else F.col(f"e.{c}")).alias(f"k{i}")
                                     for i, c in enumerate(child)])


def _parent_values(db: Mapping[str, DataFrame], parent: str, fields: list[str]) -> DataFrame:
    src = generate_seats(db) if parent == "seat" else db[parent]
    return src.select(*[F.col(f).alias(f"k{i}") for i, f in enumerate(fields)]).distinct()


def _batch_rejects(db: Mapping[str, DataFrame], table: str, rows: DataFrame) -> DataFrame:
    """(_rid, rule, target) for every rule a batch row breaks."""
    spark = rows.sparkSession
    found = []
    flags = [("not_null", n, c) for n, c in _not_null_flags(table, rows.drop("_rid"))]
    flags += [("range", n, c) for n, c in _range_flags(table, rows.drop("_rid"))]
    flags += form_flags(table)
    for rule, name, cond in flags:
        found.append(rows.where(cond).select("_rid", F.lit(rule).alias("rule"), F.lit(name).alias("target")))
    pk = rules.PRIMARY_KEYS[table]
    stored_keys = db[table].select(*pk).distinct()
    clash = rows.join(stored_keys, [rows[k].eqNullSafe(stored_keys[k]) for k in pk], "left_semi")
    # copies of a row share its digest, which is shuffled in place of the row
    digest = row_digest(rows.drop("_rid")).alias("digest")
    again = [f"again{i}" for i in range(len(pk))]
    twice = (rows.select(*[F.col(k).alias(a) for k, a in zip(pk, again)], digest).distinct()
             .groupBy(*again).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    repeated = rows.join(twice, [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(pk, again)], "left_semi")
    for part in (clash, repeated):
        found.append(part.select("_rid", F.lit("primary_key").alias("rule"),
                                 F.lit(",".join(pk)).alias("target")))
    for t, path in rules.UNIQUE:
        if t != table:
            continue
        value = F.col(path)
        known = db[table].select(value.alias("v")).where("v IS NOT NULL").distinct()
        mine = rows.select("_rid", value.alias("v")).where("v IS NOT NULL")
        shared = (rows.select(value.alias("v"), digest).where("v IS NOT NULL").distinct()
                  .groupBy("v").count().where("count > 1").select("v"))
        hit = mine.join(known.unionByName(shared), "v", "left_semi")
        found.append(hit.select("_rid", F.lit("unique").alias("rule"), F.lit(path).alias("target")))
    for t, name, lst, child, parent, pfields in rules.FOREIGN_KEYS:
        if t != table:
            continue
        refs = _ref_values(rows, lst, child)
        keys = [f"k{i}" for i in range(len(child))]
        refs = refs.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        bad = refs.join(_parent_values(db, parent, pfields), keys, "left_anti").select("_rid").distinct()
        found.append(bad.select("_rid", F.lit("foreign_key").alias("rule"), F.lit(name).alias("target")))
    return _union(found) if found else spark.createDataFrame([], "_rid bigint, rule string, target string")


def append_rows(db: Tables, batches: Mapping[str, DataFrame], as_of: str | dt.datetime | None = None,
                strict: bool = False) -> tuple[Tables, DataFrame]:
    """Append batches to several tables, parents before children.

    Each batch gets the table's defaults, then every rule: values that fit
    their types, required values,
    value ranges, primary and alternate keys against stored and incoming
    rows, and references against the stored tables plus the rows of parent
    batches accepted earlier in the same call.  Rows breaking any rule are
    rejected with (table_name, rule, target, row_key); with ``strict`` one
    rejected row refuses the whole call.  Returns the new tables and the
    rejects.
    """
    current = dict(db.items()) if hasattr(db, "items") else {n: db[n] for n in db}
    rejects = []
    spark = next(iter(batches.values())).sparkSession
    work_root(spark)
    for table in rules.PARENT_ORDER:
        if table not in batches:
            continue
        delivered = batches[table].withColumns({"_rid": F.monotonically_increasing_id(), "_problems": type_problems(table, batches[table])})
        rows = stored(apply_defaults(table, delivered, as_of, keep=("_rid", "_problems")), "incoming")
        unfit = (rows.select("_rid", F.explode("_problems").alias("p")).where("p.problem in ('unparsable', 'overflow')")
                 .select("_rid", F.lit("type").alias("rule"), F.col("p.column_name").alias("target")).distinct())
        rows = rows.drop("_problems")
        # a value that doesn't fit became NULL, so its row may break other rules too
        bad = stored(unfit.unionByName(_batch_rejects(current, table, rows)), "rejected")  # child tables need not check their parents again
        rejects.append(bad.join(rows, "_rid").select(F.lit(table).alias("table_name"), "rule",
                                                     "target", _key_json(table).alias("row_key")))
        accepted = rows.join(bad.select("_rid").distinct(), "_rid", "left_anti").drop("_rid")
        current[table] = current[table].unionByName(accepted)
    all_rejects = _union(rejects) or _empty_rejects(spark)
    if strict and not all_rejects.isEmpty():
        return db, all_rejects
    return Tables(db.spark, db.root, current) if isinstance(db, Tables) else current, all_rejects


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def delete_rows(db: Tables, table: str, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete keyed rows of ``table`` and, along cascading references, their children.

    Refused (the tables come back unchanged) while a surviving row still
    refers to a deleted one through a reference that does not cascade.
    Returns (tables, blockers as table_name, rule 'blocked_by', target
    reference, row_key).
    """
    work_root(keys.sparkSession)
    deleted: dict[str, DataFrame] = {table: keys.select(*rules.PRIMARY_KEYS[table]).distinct()}
    queue = [table]
    while queue:
        parent = queue.pop(0)
        for p, child, ccols, pcols in rules.DELETE_CASCADES:
            if p != parent:
                continue
            gone = deleted[parent].select(*[F.col(pc).alias(cc) for pc, cc in zip(pcols, ccols)])
            hit = (db[child].join(gone, ccols, "left_semi")
                   .select(*rules.PRIMARY_KEYS[child]).distinct())
            deleted[child] = hit if child not in deleted else deleted[child].unionByName(hit).distinct()
            queue.append(child)
    survivors = {}
    for t, gone in deleted.items():
        pk = rules.PRIMARY_KEYS[t]
        survivors[t] = db[t].join(gone, _null_safe_keys(db[t], gone, pk), "left_anti")
    if "staff" in deleted:
        gone_staff = deleted["staff"].select("staff_id")
        crew = (db["maintenance_record"].select("maintenance_id", F.explode("crew").alias("staff_id"))
                .join(gone_staff, "staff_id", "left_semi").select("maintenance_id").distinct())
        base = survivors.get("maintenance_record", db["maintenance_record"])
        # Crews of records touching a deleted employee are rebuilt without that employee.
        affected = base.join(crew, "maintenance_id", "left_semi")
        kept = (affected.select("maintenance_id", F.posexplode("crew").alias("pos", "member"))
                .join(gone_staff.withColumnRenamed("staff_id", "member"), "member", "left_anti")
                .groupBy("maintenance_id")
                .agg(F.array_sort(F.collect_list(F.struct("pos", "member"))).alias("c")))
        empty = F.array().cast("array<string>")
        rebuilt = (affected.drop("crew").join(kept, "maintenance_id", "left")
                   .withColumn("crew", F.coalesce(F.transform("c", lambda x: x["member"]), empty))
                   .select(*base.columns))
        survivors["maintenance_record"] = (base.join(crew, "maintenance_id", "left_anti")
                                           .unionByName(rebuilt))
    new_db = db.replace(**survivors)
    blockers = []
    cascade = {(c, tuple(cc)) for _, c, cc, _ in rules.DELETE_CASCADES}
    for t, name, lst, child, parent, pfields in rules.FOREIGN_KEYS:
        if parent not in deleted and not (parent == "seat" and "train" in deleted):
            continue
        if (t, tuple(child)) in cascade or (t == "maintenance_record" and lst == "crew"):
            continue
        keys_ = [f"k{i}" for i in range(len(child))]
        removed = (_parent_values(db, parent, pfields)
                   .join(_parent_values(new_db, parent, pfields), keys_, "left_anti"))
        blockers.append(_blocked(new_db[t], t, name, lst, child, removed))
    found = _union(blockers) or _empty_rejects(keys.sparkSession)
    found = found.checkpoint()
    if not found.isEmpty():
        return db, found
    return new_db, found


SET_NULL_TARGETS = {
    # Parent kind: (child table, child column(s), key column, may the column be NULL?)
    "shed": ("locomotive", ["shed_id", "shed_name", "shed_type", "shed_division_id",
                            "shed_capacity", "shed_inspection_flag"], "shed_id", True),
    "locomotive": ("train", ["loco_id"], "loco_id", False),
    "train_class": ("train", ["class_id"], "class_id", False),
}


def detach_children(db: Tables, parent_kind: str, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Clear the references to deleted sheds, locomotives or train classes.

    Locomotives lose every shed column; a train's locomotive or class may
    not be NULL, so referring trains block the change instead.  Returns
    (tables, blockers); with blockers the tables come back unchanged.
    """
    work_root(keys.sparkSession)
    child, cols, key_col, nullable = SET_NULL_TARGETS[parent_kind]
    gone = keys.select(F.col(keys.columns[0]).alias("_gone")).distinct()
    df = db[child]
    hit = df.join(gone, df[key_col] == gone["_gone"], "left_semi")
    if not nullable:
        blockers = hit.select(F.lit(child).alias("table_name"), F.lit("not_null").alias("rule"),
                              F.lit(key_col).alias("target"), _key_json(child).alias("row_key"))
        blockers = blockers.checkpoint()
        return db, blockers
    marked = df.join(gone, df[key_col] == gone["_gone"], "left")
    cleared = marked.select(*[F.when(F.col("_gone").isNotNull(), F.lit(None).cast(df.schema[c].dataType))
                              .otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
                              for c in df.columns])
    return db.replace(**{child: cleared}), _empty_rejects(keys.sparkSession)


def rekey(db: Tables, key: str, mapping: DataFrame) -> tuple[Tables, DataFrame]:
    """Change key values by a mapping (columns old, new) and carry them along.

    The new values replace the old ones in the key's own table and along the
    model's cascading references.  Refused, with blockers, when any other
    reference holds an old value, when a new value already exists, or when
    an old value maps to two new ones or two old values to one.
    """
    home_table, home_col = rules.KEY_HOMES[key]
    m = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new")).distinct()
    spark = mapping.sparkSession
    work_root(spark)
    problems = []
    m = m.where("_old IS NOT NULL")
    doubled = m.groupBy("_old").count().where("count > 1").select("_old").union(
        m.join(m.groupBy("_new").count().where("count > 1"), "_new", "left_semi").select("_old")).distinct()
    problems.append(doubled.select(F.lit(home_table).alias("table_name"),
                                   F.lit("conflicting_mapping").alias("rule"),
                                   F.lit(home_col).alias("target"),
                                   F.to_json(F.struct(F.col("_old").alias(home_col))).alias("row_key")))
    existing = db[home_table].select(F.col(home_col).alias("_new")).distinct()
    taken = m.join(existing, "_new", "left_semi").join(
        m.select(F.col("_old").alias("_new")), "_new", "left_anti")
    problems.append(taken.select(F.lit(home_table).alias("table_name"),
                                 F.lit("key_exists").alias("rule"), F.lit(home_col).alias("target"),
                                 F.to_json(F.struct(F.col("_new").alias(home_col))).alias("row_key")))
    cascaded = {(c_t, c_c) for k, _, _, c_t, c_c in rules.UPDATE_CASCADES if k == key}
    parent_of_key = {"division": ("station", "division_id"), "zone": ("station", "zone_id")}
    p_table, p_col = parent_of_key.get(key, (home_table, home_col))
    for t, name, lst, child, parent, pfields in rules.FOREIGN_KEYS:
        owner = "train" if parent == "seat" else parent
        if owner != p_table or p_col not in pfields:
            continue
        at = pfields.index(p_col)
        if lst is None and (t, child[at]) in cascaded:
            continue
        problems.append(_blocked(db[t], t, name, lst, child, m.select(F.col("_old").alias(f"k{at}"))))
    found = _union(problems).checkpoint()
    if not found.isEmpty():
        return db, found
    changed = {}
    targets = [(home_table, home_col)] + sorted(cascaded - {(home_table, home_col)})
    for t, c in targets:
        df = changed.get(t, db[t])
        j = df.join(m, df[c] == m["_old"], "left")
        changed[t] = j.select(*[F.coalesce(F.col("_new"), F.col(c)).alias(c) if col == c else F.col(col)
                                for col in df.columns])
    return db.replace(**changed), found
