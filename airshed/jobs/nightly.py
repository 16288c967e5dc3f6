"""Nightly pipeline: provider responses to staging, lake, warehouse and monthly means."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from airshed.jobs.extract import (
    advance_fetch_cursor,
    iter_pending_loads,
    stage_responses,
)
from airshed.jobs.load import load_records
from airshed.jobs.warehouse import advance_date_cursor, build_days
from airshed.operators.readings import collect_distinct_days
from airshed.operators.reports import compute_monthly_means
from airshed.sources.files import Folder
from airshed.sources.lake import Lake
from airshed.sources.staging import Staging
from airshed.sources.state import JobState
from airshed.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_nightly(
    responses: DataFrame, home: Folder, today: date | None = None
) -> DataFrame:
    """Run unprocessed responses through every stage and return the monthly means.

    ``home`` contains ``staging``, ``lake``, ``warehouse`` and ``state``. Each stage reads the
    previous stage's output and writes a completion marker, so an interrupted run resumes at the
    unfinished stage.
    """
    for load_id, batch in iter_pending_loads(
        responses, JobState(home / "state"), "nightly"
    ):
        _run_stages(batch, home, load_id, today)
    return compute_monthly_means(Warehouse(home / "warehouse").daily_avg.read())


def _run_stages(
    responses: DataFrame, home: Folder, load_id: int, today: date | None
) -> None:
    staging = Staging(home / "staging")
    lake = Lake(home / "lake")
    warehouse = Warehouse(home / "warehouse")
    state = JobState(home / "state")

    def extract() -> None:
        stage_responses(responses, staging, state, load_id)

    def load() -> None:
        records = Staging(staging.extracted).records()
        load_records(
            records, lake, state, load_id, staging.folder.path, newest_only=True
        )
        advance_fetch_cursor(responses, state)

    def build() -> None:
        # Include this load's days: a sweep overlaps the previous sweep's last hour, which falls on
        # a day before the cursor.
        days = state.days_of_load(load_id) + collect_distinct_days(
            lake.since(state.date_cursor.get())
        )
        advance_date_cursor(
            build_days(lake.on(days), warehouse), state.date_cursor, today
        )

    # The extract marker is stored with the staged files, so overwriting them also removes it.
    progress = state.progress(load_id)
    stages = (
        (extract, staging.extracted, f"_LOAD_{load_id}"),
        (load, progress, "loaded"),
        (build, progress, "built"),
    )
    completed = [
        index
        for index, (_, folder, marker) in enumerate(stages)
        if (folder / marker).exists()
    ]
    for stage, folder, marker in stages[max(completed, default=-1) + 1 :]:
        logger.info("Load %d: %s", load_id, stage.__name__)
        stage()
        folder.mark(marker)
