"""Publish the profile and update it incrementally with late-arriving observations."""

from collections import defaultdict
from dataclasses import astuple, dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.concurrency import run_concurrently
from speedmend.functions.fingerprints import fingerprint
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.key_filter import KeyFilter
from speedmend.operators.lookup import Lookup
from speedmend.plans.correction import Correction
from speedmend.plans.steps import FINAL_PROFILES, PROFILE_ORDER
from speedmend.settings import DEFAULTS, Settings
from speedmend.sources.arrivals import Bookmark, find_arrivals_since
from speedmend.sources.journal import Journal
from speedmend.sources.schemas import create_empty_df
from speedmend.sources.tables import Inputs, with_segid, with_segmentid
from speedmend.sources.tilegroups import Spread, TilegroupFolders, is_selected


@dataclass(frozen=True)
class _TilegroupVersion:
    """The location of a tilegroup's published rows and the fingerprints of their inputs.

    `basis` covers the profiles, map, calendar and settings; `observed` covers the observations.
    """

    version: str
    basis: str
    observed: str | None


def _compute_basis_fingerprints(inputs: Inputs, settings: Settings) -> dict[int, str]:
    """Return the `basis` fingerprint of each tilegroup that has profiles."""
    shared_tables = (
        inputs.network.road_segments,
        inputs.network.process_groups,
        inputs.holidays,
    )
    profile_digests, *shared_digests = run_concurrently(
        inputs.profiles.sparkSession,
        inputs.profiles.groupBy("tilegroup")
        .agg(fingerprint(*inputs.profiles.columns))
        .collect,
        *[table.agg(fingerprint(*table.columns)).first for table in shared_tables],
    )
    suffix = f"{[digest for (digest,) in shared_digests]} {settings!r}"
    return {
        tilegroup: sha256(f"{digest} {suffix}".encode()).hexdigest()
        for tilegroup, digest in profile_digests
    }


def _tilegroups_delivered_after(observations: DataFrame, cutoff_date: date) -> set[int]:
    recent_df = observations.where(F.col("delivery_date") > cutoff_date)
    return {row.tilegroup for row in recent_df.select("tilegroup").distinct().collect()}


@dataclass(frozen=True)
class PublishedProfile:
    """Final profiles stored in `folder`. Tilegroups are replaced independently and atomically."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.folder)

    def _latest(self, key: str) -> list:
        return next((entry.facts[key] for entry in self._journal.newest_first()), [])

    def _editions(self) -> dict[int, _TilegroupVersion]:
        return {
            tilegroup: _TilegroupVersion(*fields)
            for tilegroup, fields in self._latest("editions")
        }

    def update(
        self,
        inputs: Inputs,
        delivered_after: date | None = None,
        *,
        whole_network: bool = False,
    ) -> list[int]:
        """Publish the tilegroups whose inputs or settings changed since their last version, and return their ids.

        `inputs` holds the original profiles and all observations to date. If files have only been added since the last
        update, old observations are read only for the tilegroups that need reprocessing. The same applies if
        the caller guarantees that all new observations were delivered after the `delivered_after` date.

        A published tilegroup with no profiles in the inputs is left unchanged, unless `whole_network` is set.
        In that case it is treated as retired from the map: it is unpublished and its id is also returned.
        """
        versions, basis_digests, last_bookmark = (
            self._editions(),
            _compute_basis_fingerprints(inputs, self.settings),
            Bookmark(*self._latest("bookmark")),
        )
        if delivered_after is None:
            arrivals, bookmark = find_arrivals_since(inputs.observations, last_bookmark)
        else:
            arrivals = _tilegroups_delivered_after(inputs.observations, delivered_after)
            bookmark = Bookmark()
        same_basis = {
            tg
            for tg, metadata in versions.items()
            if metadata.basis == basis_digests.get(tg)
        }
        unchanged = (
            set()
            if arrivals is None
            else same_basis.intersection(self._latest("checked")) - arrivals
        )
        to_check = basis_digests.keys() - unchanged
        retired = versions.keys() - basis_digests.keys() if whole_network else set()
        if not to_check and not retired and bookmark == last_bookmark:
            return []

        by_tilegroup = inputs.observations.where(is_selected(to_check)).groupBy(
            "tilegroup"
        )
        observation_digests = dict.fromkeys(to_check) | dict(
            by_tilegroup.agg(fingerprint(*inputs.observations.columns)).collect()
        )
        affected = sorted(
            tg
            for tg in to_check
            if tg not in same_basis or versions[tg].observed != observation_digests[tg]
        )
        folder = self._journal.new_folder()
        if affected:
            affected_inputs = inputs.of_tilegroups(affected)
            final_df = with_segmentid(
                Correction(affected_inputs, self.settings).final_profiles
            )
            is_grouped = Spread.of(affected_inputs.profiles).is_grouped()
            TilegroupFolders(self.spark, folder, FINAL_PROFILES, PROFILE_ORDER).write(
                final_df, grouped=is_grouped
            )
        versions |= {
            tg: _TilegroupVersion(
                folder.rpartition("/")[2], basis_digests[tg], observation_digests[tg]
            )
            for tg in affected
        }
        manifest = [
            (tg, astuple(metadata))
            for tg, metadata in versions.items()
            if tg not in retired
        ]
        self._journal.record(
            "edition",
            folder,
            editions=manifest,
            checked=sorted(basis_digests),
            bookmark=astuple(bookmark),
        )
        return sorted([*affected, *retired])

    def read(self) -> DataFrame:
        """Return a snapshot of the published rows; later updates do not affect the DataFrame."""
        tilegroups_by_folder = defaultdict(set)
        for tilegroup, metadata in self._editions().items():
            tilegroups_by_folder[f"{self.folder}/{metadata.version}"].add(tilegroup)
        snapshot_df = create_empty_df(self.spark, FINAL_PROFILES)
        for folder, tilegroups in tilegroups_by_folder.items():
            snapshot_df = snapshot_df.unionByName(
                TilegroupFolders(self.spark, folder, FINAL_PROFILES).read(tilegroups)
            )
        return snapshot_df


def compare_flagged_bins(
    old_df: DataFrame, new_df: DataFrame, affected_tilegroups: list[int]
) -> DataFrame:
    """Return the bins flagged in either of two profile versions, with the speed and flags from both.

    The lookup has one row per segment, listing its flagged bins. Regardless of the lookup's size, unflagged bins
    are filtered out in the scan stage.
    """
    before = with_segid(old_df).selectExpr(
        *BIN, "mph AS first_mph", "flags AS first_flags"
    )
    after = with_segid(new_df).select(*BIN, "mph", "flags")
    flagged_keys = (
        before.where("first_flags > 0")
        .select(BIN)
        .union(after.where("flags > 0").select(BIN))
    )
    flagged_lookup = Lookup.of(
        flagged_keys.groupBy(SEGMENT).agg(F.collect_set("binid").alias("flagged_bins")),
        SEGMENT,
    )
    if not flagged_lookup.fits_broadcast:
        before, after = map(KeyFilter(flagged_keys).passing, (before, after))
    is_flagged = F.array_contains("flagged_bins", F.col("binid"))
    before, after = (
        flagged_lookup.join(df).where(is_flagged).drop("flagged_bins")
        for df in (before, after)
    )
    joined_df = before.join(after.hint("merge"), BIN)
    return joined_df.withColumn("affected", is_selected(affected_tilegroups))
