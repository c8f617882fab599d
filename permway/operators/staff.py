"""Staff reports: postings, departments, checkers, crews, divisions, payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from permway.functions import duck
from permway.functions.exprs import MONEY_SUM, ratio
from permway.plans import frames
from permway.plans.frames import Tables


def staff_postings(db: Tables, staff_ids: list[str] | None = None) -> DataFrame:
    """Each employee's station (if any), division and zone as recorded on the staff row."""
    s = db["staff"]
    if staff_ids is not None:
        s = s.where(F.col("staff_id").isin(list(staff_ids)))
    st = db["station"]
    div = F.broadcast(st.select("division_id", "division_name").distinct())
    zone = F.broadcast(st.select("zone_id", "zone_name").distinct())
    post = frames.stations(db, [F.col("station_id"), "station_name", "city"])
    return (s.join(div, "division_id").join(zone, "zone_id").join(post, "station_id", "left")
            .select("staff_id", "name", "role", "salary", "phone", "email", "station_name", "city",
                    "division_name", "zone_name"))


STAFF_POSTINGS_SQL = """
SELECT s.staff_id, s.name, s.role, s.salary, s.phone, s.email, p.station_name, p.city,
       d.division_name, z.zone_name
FROM staff s JOIN (SELECT DISTINCT division_id, division_name FROM station) d USING (division_id)
JOIN (SELECT DISTINCT zone_id, zone_name FROM station) z ON z.zone_id = s.zone_id
LEFT JOIN station p ON p.station_id = s.station_id
"""


def department_salary_stats(db: Tables, high_salary: float = 100000) -> DataFrame:
    """Head count, mean, extremes, sample deviation and high earners per department."""
    sd = F.round(F.stddev_samp("salary").cast(DecimalType(38, 10)), 2).cast("decimal(20,2)")
    return (db["staff"].groupBy("dept_id", "dept_name")
            .agg(F.count(F.lit(1)).alias("total_staff"), F.sum("salary").alias("total"),
                 F.count("salary").alias("paid"),
                 F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
                 sd.alias("salary_stddev"),
                 F.count_if(F.col("salary") > F.lit(high_salary)).alias("high_earners"))
            .select("dept_id", "dept_name", "total_staff",
                    ratio(F.col("total"), F.col("paid"), num_type=MONEY_SUM).alias("avg_salary"),
                    "min_salary", "max_salary", "salary_stddev", "high_earners"))


DEPARTMENT_SALARY_STATS_SQL = f"""
SELECT dept_id, dept_name, count(*)::BIGINT AS total_staff,
       {duck.half_up('sum(salary)', 'count(salary)', num_scale=2)} AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary,
       round(CAST(stddev_samp(salary) AS DECIMAL(38,10)), 2)::DECIMAL(20,2) AS salary_stddev,
       count(*) FILTER (WHERE salary > 100000)::BIGINT AS high_earners
FROM staff GROUP BY ALL
"""


def station_ticket_checkers(db: Tables, station_id: str | None = None) -> DataFrame:
    """Ticket checkers per station of their checker assignment."""
    s = (db["staff"].where(F.col("checker").isNotNull())
         .select(F.col("checker.station_id").alias("station_id"), "staff_id",
                 F.col("name").alias("ticket_checker"), F.col("checker.fine_log").alias("fine_log")))
    if station_id is not None:
        s = s.where(F.col("station_id") == station_id)
    st = frames.stations(db, ["station_id", "station_name"])
    return s.join(st, "station_id").select("station_id", "station_name", "staff_id",
                                           "ticket_checker", "fine_log")


STATION_TICKET_CHECKERS_SQL = """
SELECT s.station_id, s.station_name, f.staff_id, f.name AS ticket_checker, f.checker.fine_log AS fine_log
FROM staff f JOIN station s ON s.station_id = f.checker.station_id
WHERE f.checker IS NOT NULL
"""


def train_crew(db: Tables) -> DataFrame:
    """Every train with each pairing of its drivers and guards (NULLs where none)."""
    s = db["staff"]
    drivers = (s.where(F.col("driver.train_id").isNotNull())
               .select(F.col("driver.train_id").alias("train_id"),
                       F.col("staff_id").alias("driver_id"), F.col("name").alias("driver_name")))
    guards = (s.where(F.col("guard.train_id").isNotNull())
              .select(F.col("guard.train_id").alias("train_id"),
                      F.col("staff_id").alias("guard_id"), F.col("name").alias("guard_name")))
    t = db["train"].select("train_id")
    return (t.join(drivers, "train_id", "left").join(guards, "train_id", "left")
            .select("train_id", "driver_id", "driver_name", "guard_id", "guard_name"))


TRAIN_CREW_SQL = """
SELECT t.train_id, d.staff_id AS driver_id, d.name AS driver_name, g.staff_id AS guard_id, g.name AS guard_name
FROM train t LEFT JOIN staff d ON d.driver.train_id = t.train_id
LEFT JOIN staff g ON g.guard.train_id = t.train_id
"""


def staff_by_role(db: Tables, role: str | None = None) -> DataFrame:
    """Employee directory; optionally one role (exact, case-sensitive)."""
    s = db["staff"]
    if role is not None:
        s = s.where(F.col("role") == role)
    return s.select("staff_id", "name", "role", "dept_id", "station_id", "division_id", "zone_id",
                    "phone", "email", "salary")


STAFF_BY_ROLE_SQL = """
SELECT staff_id, name, role, dept_id, station_id, division_id, zone_id, phone, email, salary FROM staff
"""


def division_staffing(db: Tables) -> DataFrame:
    """Head count and mean salary for every division, with the division's own zone."""
    per = (db["staff"].groupBy("division_id")
           .agg(F.count(F.lit(1)).alias("staff_count"), F.sum("salary").alias("total"),
                F.count("salary").alias("paid")))
    return (frames.divisions(db).join(per, "division_id", "left")
            .select("division_id", "division_name", "zone_name",
                    F.coalesce("staff_count", F.lit(0).cast("bigint")).alias("staff_count"),
                    ratio(F.col("total"), F.col("paid"), num_type=MONEY_SUM).alias("avg_salary")))


DIVISION_STAFFING_SQL = f"""
SELECT d.division_id, d.division_name, d.zone_name, count(s.staff_id)::BIGINT AS staff_count,
       {duck.half_up('sum(s.salary)', 'count(s.salary)', num_scale=2)} AS avg_salary
FROM (SELECT DISTINCT division_id, division_name, zone_id, zone_name FROM station) d
LEFT JOIN staff s USING (division_id) GROUP BY ALL
"""


def payroll_by_role(db: Tables) -> DataFrame:
    """Staff count, total and mean salary per role."""
    return (db["staff"].groupBy("role")
            .agg(F.count(F.lit(1)).alias("staff_count"),
                 F.sum("salary").cast(MONEY_SUM).alias("total_salary"))
            .select("role", "staff_count", "total_salary",
                    ratio(F.col("total_salary"), F.col("staff_count"), 6, num_type=MONEY_SUM,
                          precision=26).alias("avg_salary")))


PAYROLL_BY_ROLE_SQL = f"""
SELECT role, count(*)::BIGINT AS staff_count, sum(salary)::DECIMAL(22,2) AS total_salary,
       {duck.half_up('sum(salary)', 'count(*)', 6, num_scale=2, precision=26)} AS avg_salary
FROM staff GROUP BY ALL
"""


def staff_zone_mismatch(db: Tables) -> DataFrame:
    """Employees whose recorded zone is not their recorded division's zone."""
    dz = F.broadcast(db["station"].select("division_id", F.col("zone_id").alias("division_zone_id"))
                     .distinct())
    return (db["staff"].select("staff_id", "division_id", "zone_id").join(dz, "division_id")
            .where(~F.col("zone_id").eqNullSafe(F.col("division_zone_id")))
            .select("staff_id", "division_id", "zone_id", "division_zone_id"))


STAFF_ZONE_MISMATCH_SQL = """
SELECT s.staff_id, s.division_id, s.zone_id, d.zone_id AS division_zone_id
FROM staff s JOIN (SELECT DISTINCT division_id, zone_id FROM station) d USING (division_id)
WHERE s.zone_id IS DISTINCT FROM d.zone_id
"""
