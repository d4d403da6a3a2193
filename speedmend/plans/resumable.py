"""Run steps 1 and 2 in batches of tilegroups, so an interrupted run loses at most one batch."""

from dataclasses import replace

from speedmend.plans import steps
from speedmend.plans.progress import Step
from speedmend.settings import DEFAULTS, Settings
from speedmend.sources.tables import Source


def list_pending_tilegroups(source: Source, scratch: steps.Scratch) -> list[int]:
    """Return the sorted tilegroups that have profiles but have not completed step 2."""
    return sorted(
        set(source.profile_table.tilegroups())
        - scratch.progress.completed(Step.CORRECT).keys()
    )


def resume(
    source: Source,
    scratch: steps.Scratch,
    settings: Settings = DEFAULTS,
    batch_size: int = 40,
) -> None:
    """Process pending tilegroups, `batch_size` at a time, writing to the standard folders that step 3 publishes from.

    Partial output from an interrupted run is overwritten. Completed tilegroups are skipped, so resuming a finished
    run writes nothing.
    """
    if batch_size < 1:
        raise ValueError("a wave needs at least one tilegroup")
    if any(
        entry.settings != repr(settings)
        for entry in scratch.progress.completed(Step.CORRECT).values()
    ):
        raise ValueError(
            f"{scratch.folder} holds tilegroups that were corrected with other settings"
        )
    pending = list_pending_tilegroups(source, scratch)
    overwrite_scratch = replace(scratch, overwrite=True)
    batches = [
        pending[start : start + batch_size]
        for start in range(0, len(pending), batch_size)
    ]
    if not batches and overwrite_scratch.run_no == 1:
        batches = [[]]  # Write empty outputs even if the map has no tilegroups
    for batch in batches:
        steps.summarize(source, overwrite_scratch, batch, settings)
        steps.correct(overwrite_scratch, batch, settings)
