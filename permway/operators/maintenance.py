"""Maintenance reports: service age of engines, sheds, train servicing, crews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.functions.exprs import date_lit
from permway.plans.frames import Tables


def locomotive_service_age(db: Tables, as_of: str | dt.date) -> DataFrame:
    """Per locomotive: the latest service of the trains it pulls and days since."""
    last_per_train = (db["maintenance_record"].groupBy("train_id")
                      .agg(F.max("maintenance_date").alias("last_service_date")))
    per_loco = (db["train"].where(F.col("loco_id").isNotNull()).select("train_id", "loco_id")
                .join(last_per_train, "train_id").groupBy("loco_id")
                .agg(F.max("last_service_date").alias("last_service_date")))
    return (db["locomotive"].select("loco_id", "loco_class", "shed_name")
            .join(per_loco, "loco_id", "left")
            .select("loco_id", "loco_class", "shed_name", "last_service_date",
                    F.datediff(date_lit(as_of), F.col("last_service_date"))
                    .alias("days_since_service")))


LOCOMOTIVE_SERVICE_AGE_SQL = """
SELECT l.loco_id, l.loco_class, l.shed_name, max(m.maintenance_date) AS last_service_date,
       (DATE '2026-05-01' - max(m.maintenance_date))::INTEGER AS days_since_service
FROM locomotive l LEFT JOIN train t ON t.loco_id = l.loco_id
LEFT JOIN maintenance_record m ON m.train_id = t.train_id
GROUP BY ALL
"""


def overdue_locomotives(db: Tables, as_of: str | dt.date, max_days: int = 60) -> DataFrame:
    """Locomotives never serviced or not serviced within ``max_days``."""
    return (locomotive_service_age(db, as_of)
            .where(F.col("last_service_date").isNull() | (F.col("days_since_service") > max_days)))


OVERDUE_LOCOMOTIVES_SQL = f"""
SELECT * FROM ({LOCOMOTIVE_SERVICE_AGE_SQL})
WHERE last_service_date IS NULL OR days_since_service > 60
"""


def shed_locomotives(db: Tables, shed_id: str | None = None) -> DataFrame:
    """Locomotives housed at each maintenance shed."""
    loco = db["locomotive"].where(F.col("shed_id").isNotNull())
    if shed_id is not None:
        loco = loco.where(F.col("shed_id") == shed_id)
    return loco.select("shed_id", "shed_name", "shed_type", "loco_id", "loco_class")


SHED_LOCOMOTIVES_SQL = """
SELECT shed_id, shed_name, shed_type, loco_id, loco_class FROM locomotive WHERE shed_id IS NOT NULL
"""


def status_labels(months: int, days: int) -> tuple[str, str]:
    return (f"IN_LAST_{months} Month {days} Days", f"OLDER_THAN_{months} Month {days} Days")


def train_maintenance_status(db: Tables, as_of: str | dt.date, months: int = 1,
                             days: int = 5) -> DataFrame:
    """Each train's latest maintenance and whether it is within the look-back."""
    cutoff = F.date_sub(F.add_months(date_lit(as_of), -months), days)
    recent, older = status_labels(months, days)
    last = (db["maintenance_record"].groupBy("train_id")
            .agg(F.max("maintenance_date").alias("last_maintenance")))
    status = (F.when(F.col("last_maintenance").isNull(), "NO_RECORD")
              .when(F.col("last_maintenance") >= cutoff, recent).otherwise(older))
    return (db["train"].select("train_id", "train_name").join(last, "train_id", "left")
            .select("train_id", "train_name", "last_maintenance", status.alias("maintenance_status")))


TRAIN_MAINTENANCE_STATUS_SQL = """
SELECT t.train_id, t.train_name, max(m.maintenance_date) AS last_maintenance,
       CASE WHEN max(m.maintenance_date) IS NULL THEN 'NO_RECORD'
            WHEN max(m.maintenance_date) >= DATE '2026-03-27' THEN 'IN_LAST_1 Month 5 Days'
            ELSE 'OLDER_THAN_1 Month 5 Days' END AS maintenance_status
FROM train t LEFT JOIN maintenance_record m USING (train_id) GROUP BY ALL
"""


def maintenance_crew(db: Tables, maintenance_id: str | None = None) -> DataFrame:
    """Staff listed on each maintenance job, with their roles."""
    m = db["maintenance_record"]
    if maintenance_id is not None:
        m = m.where(F.col("maintenance_id") == maintenance_id)
    crew = (m.select("maintenance_id", "train_id", "maintenance_date",
                     F.explode("crew").alias("staff_id")).distinct())
    s = db["staff"].select("staff_id", F.col("role").alias("staff_role"))
    return crew.join(s, "staff_id").select("maintenance_id", "train_id", "maintenance_date",
                                           "staff_id", "staff_role")


MAINTENANCE_CREW_SQL = """
SELECT DISTINCT m.maintenance_id, m.train_id, m.maintenance_date, m.staff_id, s.role AS staff_role
FROM (SELECT maintenance_id, train_id, maintenance_date, unnest(crew) AS staff_id FROM maintenance_record) m
JOIN staff s USING (staff_id)
"""


def inactive_locomotives_by_zone(db: Tables) -> DataFrame:
    """Locomotives pulling no active train, counted by their shed's zone."""
    active = (db["train"].where((F.col("train_status") == "Active") & F.col("loco_id").isNotNull())
              .select("loco_id"))
    zones = F.broadcast(db["station"].select(F.col("division_id").alias("shed_division_id"),
                                             "zone_id", "zone_name").distinct())
    return (db["locomotive"].select("loco_id", "shed_division_id")
            .join(active, "loco_id", "left_anti").join(zones, "shed_division_id", "left")
            .groupBy("zone_id", "zone_name")
            .agg(F.count(F.lit(1)).alias("inactive_locomotives")))


INACTIVE_LOCOMOTIVES_BY_ZONE_SQL = """
SELECT z.zone_id, z.zone_name, count(*)::BIGINT AS inactive_locomotives
FROM locomotive l
LEFT JOIN (SELECT DISTINCT division_id, zone_id, zone_name FROM station) z ON z.division_id = l.shed_division_id
WHERE l.loco_id NOT IN (SELECT loco_id FROM train WHERE train_status = 'Active' AND loco_id IS NOT NULL)
GROUP BY ALL
"""
