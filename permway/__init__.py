"""permway: railway operations analytics on Spark DataFrames.

The package reads the raw feeds of a passenger railway (network, rolling
stock, staff, accounts, timetable, payments, bookings, refunds and live
running reports) and offers table-scale reports, integrity checks, batch
writes and streaming jobs over them, all expressed with Spark's own
DataFrame operators.
"""

__version__ = "0.1.0"
