"""Fragments of DuckDB SQL used by the reference SQL of the reports.

DuckDB divides decimals in doubles, so exact half-up rounding is written in
integer arithmetic here: for integers p and q > 0, round(p / q) half away
from zero is sign(p) * ((2|p| + q) // 2q).
"""

from __future__ import annotations


def half_up(num: str, den: str, scale: int = 2, num_scale: int = 0, precision: int = 20) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` is an integer or a decimal with ``num_scale`` fraction digits;
    ``den`` is an integer.  NULL when ``den`` is 0 or NULL.
    """
    p = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** scale})"
    q = f"(CAST(({den}) AS HUGEINT) * {10 ** num_scale})"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    body = (f"CAST(CAST(sign({p}) * sign({q}) * ((2 * abs({p}) + abs({q})) // (2 * abs({q})))"
            f" AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale}))")
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE {body} END)"


def bookings(cols: str = "*") -> str:
    """Distinct booking rows."""
    return f"(SELECT DISTINCT {cols} FROM tickets)"


PASSENGERS = ("(SELECT b.pnr, b.user_id, b.schedule_train_id, b.schedule_starting_ts, b.booking_ts,"
              " p.passenger_id, p.train_id, p.coach_code, p.seat_number, p.name, p.gender, p.dob,"
              " p.berth_pref FROM (SELECT *, unnest(passengers) AS p FROM (SELECT DISTINCT * FROM"
              " tickets)) b)")

CURRENT_REPORTS = ("(SELECT schedule_train_id, schedule_starting_ts, station_id, reported_time,"
                   " delay_minutes FROM (SELECT *, row_number() OVER (PARTITION BY"
                   " schedule_train_id, schedule_starting_ts, station_id ORDER BY reported_time"
                   " DESC, delay_minutes DESC) AS rn FROM live_train_status) WHERE rn = 1)")
