"""Incrementally aggregate harmonic sums per segment and local time-of-week bin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from speedmend.keys import BIN
from speedmend.operators.holidays import drop_holidays
from speedmend.operators.network import RoadNetwork
from speedmend.operators.summaries import harmonic_sum_aggs
from speedmend.sources.journal import BatchTable
from speedmend.sources.schemas import BIGINT, DOUBLE, INT, make_schema
from speedmend.streaming.job import StreamJob

_SUMS_SCHEMA = make_schema(
    tilegroup=BIGINT,
    segid=BIGINT,
    binid=INT,
    cnts=BIGINT,
    speed=DOUBLE,
    last_minute=INT,
)


def _merge_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(BIN).agg(
        F.sum("cnts").alias("cnts"),
        F.sum("speed").alias("speed"),
        F.max("last_minute").alias("last_minute"),
    )


class BinSummaryStream(StreamJob):
    """Aggregates non-holiday observations with a non-null speed by bin, however late they arrive.

    Bins are never finalized, so a streaming aggregation would duplicate the whole table in the state store.
    Since the sums are additive, each micro-batch appends its partial aggregates to the stored table instead.
    """

    def __init__(
        self,
        observations: DataFrame,
        folder: str,
        network: RoadNetwork,
        calendar: DataFrame,
    ) -> None:
        super().__init__(observations, folder)
        self.network = network
        self.calendar = calendar
        self._table = BatchTable(self.journal("summaries"), _SUMS_SCHEMA, _merge_sums)

    def _store(self, observations: DataFrame, batch_id: int) -> None:
        valid_df = drop_holidays(
            self.network.localize(observations.where("kph IS NOT NULL")), self.calendar
        )
        sums = valid_df.groupBy(BIN).agg(
            *harmonic_sum_aggs(), F.max("minute").alias("last_minute")
        )
        self._table.add(f"batch-{batch_id}", sums)
        self._table.compact()

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._table.read()
