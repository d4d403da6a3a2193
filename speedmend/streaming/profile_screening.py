"""Screen profiles incrementally as their bins arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from speedmend.keys import SEGMENT
from speedmend.operators.screening import screen_profiles
from speedmend.settings import DEFAULTS, ScreeningThresholds
from speedmend.sources.journal import KeyedTable
from speedmend.sources.schemas import BIGINT, DOUBLE, INT, make_schema
from speedmend.streaming.job import StreamJob, foreach_update_batch

_CANDIDATES_SCHEMA = make_schema(
    tilegroup=BIGINT, segid=BIGINT, bins=INT, max_sd=DOUBLE, max_ratio=DOUBLE
)


class ProfileScreeningStream(StreamJob):
    """Maintains a table of suspect segments, deleting those that pass screening once more bins arrive.

    The state for each segment holds the speeds of its few hundred bins. Each micro-batch screens only the
    segments that received new bins, using the same operator as the batch job.
    """

    def __init__(
        self,
        profiles: DataFrame,
        folder: str,
        screen: ScreeningThresholds = DEFAULTS.screen,
    ) -> None:
        super().__init__(profiles, folder)
        self.screen = screen
        self._table = KeyedTable(
            self.journal("candidates"), _CANDIDATES_SCHEMA, SEGMENT
        )

    def _store(self, segments: DataFrame, batch_id: int) -> None:
        screened_df = screen_profiles(
            segments.select(*SEGMENT, F.inline("known")), self.screen
        )
        self._table.apply(
            batch_id, screened_df.withColumn("removed", ~F.col("suspect"))
        )

    def writer(self) -> DataStreamWriter:
        segments = self.rows.groupBy(SEGMENT).agg(
            F.collect_list(F.struct("binid", "mph")).alias("known")
        )
        return foreach_update_batch(segments, self._store)

    def read(self) -> DataFrame:
        return self._table.read()
