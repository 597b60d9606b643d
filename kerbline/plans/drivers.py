"""Jobs that compute driver counts, passenger statistics and fleets of drivers who share cabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.measures import epoch_day
from kerbline.operators import drivers
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import TRIPS_SQL

_TOTALS_SQL = f"""WITH {TRIPS_SQL},
totals AS (
    SELECT license, CAST(sum(passengers) AS BIGINT) AS passengers, count(DISTINCT pickup_date) AS active_days
    FROM good WHERE license <> 'null' GROUP BY ALL)"""


def license_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct licences among valid trips."""
    return drivers.count_licenses(inputs.load_valid_trips(spark, data_dir))


LICENSE_COUNT_SQL = f"WITH {TRIPS_SQL} SELECT count(*) AS drivers FROM (SELECT DISTINCT license FROM good)"


def trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence, passenger count and epoch day of every valid trip that has a driver."""
    driver_trips_df = inputs.load_valid_trips(spark, data_dir).where(
        drivers.has_driver()
    )
    return driver_trips_df.select(
        "trip_id", "license", "passengers", epoch_day("pickup_ts").alias("epoch_day")
    )


TRIP_DAYS_SQL = f"""WITH {TRIPS_SQL}
SELECT trip_id, license, passengers, pickup_date - DATE '1970-01-01' AS epoch_day FROM good WHERE license <> 'null'"""


def per_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's mean passenger count per active day."""
    return drivers.compute_passengers_per_active_day(
        drivers.compute_daily_totals(inputs.load_valid_trips(spark, data_dir))
    )


PER_ACTIVE_DAY_SQL = (
    f"{_TOTALS_SQL} SELECT *, passengers / active_days AS per_day FROM totals"
)


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's total passengers and number of active days."""
    return per_active_day(spark, data_dir).drop("per_day")


TOTALS_SQL = f"{_TOTALS_SQL} SELECT * FROM totals"


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pickup dates per driver."""
    return per_active_day(spark, data_dir).select("license", "active_days")


ACTIVE_DAYS_SQL = f"{_TOTALS_SQL} SELECT license, active_days FROM totals"


def per_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's passengers per calendar day, assuming a 31-day month."""
    return drivers.compute_passengers_per_calendar_day(
        inputs.load_valid_trips(spark, data_dir)
    )


PER_CALENDAR_DAY_SQL = (
    f"{_TOTALS_SQL} SELECT license, passengers, passengers / 31 AS per_day FROM totals"
)


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's total passenger count."""
    return per_calendar_day(spark, data_dir).drop("per_day")


PASSENGERS_SQL = f"{_TOTALS_SQL} SELECT license, passengers FROM totals"


def busiest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 drivers by passenger count."""
    return drivers.get_busiest_drivers(inputs.load_valid_trips(spark, data_dir))


BUSIEST_SQL = f"""{_TOTALS_SQL}
SELECT license, passengers, passengers / 31 AS per_day,
       CAST(row_number() OVER (ORDER BY passengers DESC, license) AS INT) AS driver_rank
FROM totals QUALIFY driver_rank <= 20"""


def daily_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and passengers per driver and date, and add the driver's mean daily passengers."""
    return drivers.with_driver_mean(
        drivers.compute_daily_totals(inputs.load_valid_trips(spark, data_dir))
    )


DAILY_PASSENGERS_SQL = f"""WITH {TRIPS_SQL}
SELECT license, pickup_date, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers,
       avg(sum(passengers)) OVER (PARTITION BY license) AS driver_mean
FROM good WHERE license <> 'null' GROUP BY 1, 2"""


def passenger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum, mean, median and minimum passengers per active day across all drivers."""
    return drivers.compute_daily_passenger_stats(per_active_day(spark, data_dir))


PASSENGER_SUMMARY_SQL = f"""
SELECT count(*) AS drivers, max(per_day) AS max_per_day, avg(per_day) AS mean_per_day,
       median(per_day) AS median_per_day, min(per_day) AS min_per_day
FROM ({PER_ACTIVE_DAY_SQL})"""


def fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each driver to a fleet: a connected component of drivers linked by shared cabs."""
    return drivers.find_fleets(inputs.load_valid_trips(spark, data_dir))
