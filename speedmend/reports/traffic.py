"""Reports on days with atypical traffic and whether they appear in the holiday calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import DECIMALS, MPH_PER_KPH
from speedmend.keys import BIN
from speedmend.operators.holidays import REGION_DAY, mark_holidays


def compute_holiday_effect(localized: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare holiday and non-holiday speeds for the same segments and bins, by region, day type and hour."""
    holiday_date = F.when(F.col("on_holiday"), F.col("local_date")).alias("holiday")
    non_holiday_mean = F.when(F.isnull("holiday"), F.col("mph_sum") / F.col("cnts"))
    observation_count = F.sum("cnts")
    return (
        mark_holidays(
            localized.where("kph > 0 AND holiday_region_id IS NOT NULL"), calendar
        )
        .groupBy(*BIN, "holiday_region_id", holiday_date)
        .agg(F.count("*").alias("cnts"), (F.sum("kph") * MPH_PER_KPH).alias("mph_sum"))
        .withColumn("usual", F.max(non_holiday_mean).over(Window.partitionBy(BIN)))
        .where("holiday IS NOT NULL AND usual IS NOT NULL")
        .groupBy(
            "holiday_region_id",
            week.day_type().alias("dws"),
            week.hour_of_day().alias("local_hour"),
        )
        .agg(
            observation_count.alias("observations"),
            F.count_distinct("holiday").cast("int").alias("holiday_dates"),
            (F.sum("mph_sum") / observation_count).alias("holiday_mph"),
            (F.sum(F.expr("usual * cnts")) / observation_count).alias("usual_mph"),
        )
        .withColumn("speed_index", F.expr("holiday_mph / usual_mph"))
    )


def compute_daily_speed_index(
    localized: DataFrame,
    profiles: DataFrame,
    calendar: DataFrame,
    min_observations: int = 20,
    normal_range: tuple[float, float] = (0.9, 1.1),
) -> DataFrame:
    """Compute the observed-to-profile speed ratio per region and day, marking each region's outliers as `unusual`.

    An unusual day that is not `listed` as a holiday suggests a disruption such as a storm, or a missing holiday.
    """
    expected_speeds = profiles.where(
        week.in_bins(week.WEEK) & (F.col("mph") > 0)
    ).select(*BIN, "mph")
    relative_index = F.round(F.col("speed_index") / F.col("usual_index"), DECIMALS)
    return (
        localized.where("kph > 0 AND holiday_region_id IS NOT NULL")
        .groupBy(*BIN, *REGION_DAY)
        .agg(F.count("*").alias("cnts"), F.sum("kph").alias("kph_sum"))
        .join(expected_speeds.hint("merge"), BIN)
        .groupBy(REGION_DAY)
        .agg(
            F.sum("cnts").alias("observations"),
            (F.sum("kph_sum") * MPH_PER_KPH / F.sum(F.expr("mph * cnts"))).alias(
                "speed_index"
            ),
        )
        .where(F.col("observations") >= min_observations)
        .withColumn(
            "usual_index",
            F.median("speed_index").over(Window.partitionBy("holiday_region_id")),
        )
        .withColumn("unusual", ~relative_index.between(*normal_range))
        .transform(mark_holidays, calendar)
        .withColumnRenamed("on_holiday", "listed")
    )
