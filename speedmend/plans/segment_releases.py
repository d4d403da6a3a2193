"""Store the road segment table and upsert new map releases into it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.sources.delimited import parse_lines
from speedmend.sources.journal import BatchTable, Journal
from speedmend.sources.schemas import LINES, ROAD_SEGMENTS, STRING, extend_schema

_ID_COLUMN = "roadsegmentid"


def upsert_segments(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming segments, returning one row per id on either side with the `action` taken.

    For each id, the incoming row with the highest `line_id` replaces the entire existing row.
    """
    row = F.struct(*ROAD_SEGMENTS.names)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing_df.select(_ID_COLUMN, row.alias("old"))
        .join(
            incoming_df.groupBy(_ID_COLUMN).agg(F.max_by(row, "line_id").alias("new")),
            _ID_COLUMN,
            "full",
        )
        .select(F.coalesce(new, old).alias("row"), action.alias("action"))
        .select("row.*", "action")
    )


@dataclass(frozen=True)
class SegmentTable:
    """Road segments stored in `folder`. Readers see the previous version until a merge commits."""

    spark: SparkSession
    folder: str

    @property
    def _segments(self) -> BatchTable:
        schema = extend_schema(ROAD_SEGMENTS, action=STRING)
        return BatchTable(Journal(self.spark, f"{self.folder}/segments"), schema)

    @property
    def _rejects(self) -> BatchTable:
        schema = extend_schema(LINES, release=STRING, reason=STRING)
        return BatchTable(Journal(self.spark, f"{self.folder}/rejected_lines"), schema)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._segments.journal.names())

    def create(self, road_segments: DataFrame) -> None:
        """Initialize the table from the current map, deduplicated by segment id."""
        if self.exists():
            raise FileExistsError(f"{self.folder} already holds a segment table")
        initial_df = road_segments.dropDuplicates([_ID_COLUMN]).withColumn(
            "action", F.lit("inserted")
        )
        self._segments.replace("initial", initial_df)

    def merge(self, release: str, lines: DataFrame) -> None:
        """Upsert the lines of the given release, quarantining those that are malformed or have no id."""
        reason = F.when(~F.col("well_formed"), "malformed").when(
            F.isnull(_ID_COLUMN), "no_id"
        )
        parsed_df = parse_lines(lines, ROAD_SEGMENTS).withColumns(
            {"release": F.lit(release), "reason": reason}
        )
        self._rejects.add(release, parsed_df.where("reason IS NOT NULL"))
        self._segments.replace(
            release, upsert_segments(self.read(), parsed_df.where("reason IS NULL"))
        )

    def read(self) -> DataFrame:
        """Return the current segments."""
        return self.last_actions().drop("action")

    def last_actions(self) -> DataFrame:
        """Return each segment with its `action` from the latest merge."""
        return self._segments.read()

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines with their `release` and rejection `reason`."""
        return self._rejects.read()
