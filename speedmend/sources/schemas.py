"""Schemas of the input tables. For delimited files, column order matches the field order in each line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType([*schema, *make_schema(**columns)])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).where("false")


PROFILES = make_schema(
    tilegroup=BIGINT,
    segmentid=BIGINT,
    binid=INT,
    mph=INT,
    points=INT,
    stddev=DOUBLE,
    weekcount=INT,
)
OBSERVATIONS = make_schema(
    tilegroup=BIGINT, segmentid=BIGINT, minute=INT, kph=INT, delivery_date=DateType()
)
ROAD_SEGMENTS = make_schema(
    roadsegmentid=BIGINT,
    projected_travel_path=BIGINT,
    length_miles=DOUBLE,
    avg_speed=DOUBLE,
    std_dev=DOUBLE,
    frc=INT,
    process_group_id=BIGINT,
    speed_limit=DOUBLE,
    region=STRING,
)
PROCESS_GROUPS = make_schema(
    pg_id=BIGINT,
    name=STRING,
    utc_offset_hours=INT,
    observes_dst=INT,
    dst_region_id=BIGINT,
    holiday_region_id=BIGINT,
    country_code=STRING,
    time_zone_info=STRING,
    region=STRING,
)
HOLIDAYS = make_schema(holidaytypeid=BIGINT, holidayregionid=BIGINT, holidaydate=STRING)
BIN_REVIEWS = make_schema(
    review_id=BIGINT,
    tilegroup=BIGINT,
    segmentid=BIGINT,
    binid=INT,
    is_faulty=BooleanType(),
    reviewed_at=TimestampNTZType(),
)
LINES = make_schema(line_id=BIGINT, file_name=STRING, raw_line=STRING)

TABLES = {
    "weekly_profiles": PROFILES,
    "previous_profiles": PROFILES,
    "speed_observations": OBSERVATIONS,
    "road_segments": ROAD_SEGMENTS,
    "process_groups": PROCESS_GROUPS,
    "holidays": HOLIDAYS,
    "bin_reviews": BIN_REVIEWS,
    "segment_lines": LINES,
    "process_group_lines": LINES,
    "holiday_lines": LINES,
}

# Maps each table of archived raw text lines to the expected schema of those lines.
LINE_LAYOUTS = {
    "segment_lines": ROAD_SEGMENTS,
    "process_group_lines": PROCESS_GROUPS,
    "holiday_lines": HOLIDAYS,
}
