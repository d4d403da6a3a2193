"""Ingest delivered observations into the tilegroup partitions that step 1 reads."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.concurrency import run_concurrently
from speedmend.functions.clock import delivery_delay
from speedmend.functions.fingerprints import fingerprint
from speedmend.operators.lookup import Lookup
from speedmend.sources.schemas import OBSERVATIONS, STRING, extend_schema
from speedmend.sources.tilegroups import TilegroupFolders, folder_name
from speedmend.workspace import materialize

MAX_DELAY_DAYS = 365
ACCEPTED = "accepted"
_DELIVERY_KEYS = ["tilegroup", "delivery_date"]
_LANDED_SCHEMA = extend_schema(OBSERVATIONS, part=STRING)


def landing_status() -> Column:
    """Return the first validation failure of an observation, or 'accepted' if it is valid."""
    return (
        F.when(F.isnull("segmentid"), "no_segment")
        .when(F.isnull("minute"), "no_minute")
        .when(F.isnull("kph") | (F.col("kph") < 0), "no_speed")
        .when(~delivery_delay().between(0, MAX_DELAY_DAYS), "bad_clock")
        .otherwise(ACCEPTED)
    )


def _filter_new_deliveries(
    target: TilegroupFolders, incoming_df: DataFrame, part: str
) -> DataFrame:
    """Drop the deliveries that already exist in the target, raising FileExistsError if their rows differ."""
    if not target.tilegroups():
        return incoming_df
    digest = fingerprint(*OBSERVATIONS.names)
    incoming_digests = materialize(
        incoming_df.groupBy(_DELIVERY_KEYS).agg(digest.alias("offered"))
    )
    min_date, max_date = incoming_digests.agg(
        F.min("delivery_date"), F.max("delivery_date")
    ).first()
    is_same_part = F.coalesce("part", F.lit("")) == part
    existing_df = target.read().where(
        F.col("delivery_date").between(min_date, max_date) & is_same_part
    )
    landed = Lookup.of(
        existing_df.groupBy(_DELIVERY_KEYS)
        .agg(digest.alias("landed"))
        .join(incoming_digests, _DELIVERY_KEYS),
        _DELIVERY_KEYS,
    )
    if (
        conflict := landed.rows.where("offered != landed")
        .orderBy(_DELIVERY_KEYS)
        .first()
    ):
        raise FileExistsError(
            f"other rows have been landed for tilegroup {conflict.tilegroup} on {conflict.delivery_date};"
            " land a further part of a delivery under a name of its own"
        )
    return landed.select().join_skewed(incoming_df, "left_anti")


@dataclass(frozen=True)
class LandingZone:
    """Accepted and quarantined observations stored under `folder`."""

    spark: SparkSession
    folder: str

    @property
    def accepted(self) -> TilegroupFolders:
        return TilegroupFolders(
            self.spark, f"{self.folder}/observations", _LANDED_SCHEMA
        )

    @property
    def quarantine(self) -> TilegroupFolders:
        return TilegroupFolders(
            self.spark,
            f"{self.folder}/quarantine",
            extend_schema(_LANDED_SCHEMA, status=STRING),
        )

    def land(self, observations: DataFrame, part: str = "") -> None:
        """Append each row unchanged to the accepted or quarantine table, skipping deliveries that were already landed.

        A delivery is keyed by tilegroup, delivery date and `part`. If one is resubmitted with different rows, nothing
        is written. The two targets are checked independently, so a run that wrote only one can safely be retried.
        """
        validated_df = observations.withColumns(
            {"status": landing_status(), "part": F.lit(part)}
        )
        is_valid = F.col("status") == ACCEPTED
        run_concurrently(
            self.spark,
            partial(
                self.accepted.append,
                _filter_new_deliveries(
                    self.accepted, validated_df.where(is_valid), part
                ),
            ),
            partial(
                self.quarantine.append,
                _filter_new_deliveries(
                    self.quarantine, validated_df.where(~is_valid), part
                ),
            ),
        )

    def report(self) -> DataFrame:
        """Summarize the landed observations by tilegroup and status."""
        landed_df = (
            self.accepted.read()
            .withColumn("status", F.lit(ACCEPTED))
            .unionByName(self.quarantine.read())
        )
        return landed_df.groupBy("tilegroup", "status").agg(
            folder_name().alias("folder"),
            F.count("*").alias("observations"),
            F.count_distinct("segmentid").alias("segments"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum("kph").alias("kph_sum"),
        )
