"""Extract readings from landed provider responses into validated staging files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.jobs.checks import check_load
from airshed.operators.history import extract_readings
from airshed.operators.quality import EXTRACT_SUITE
from airshed.schemas import POINT_COLUMNS
from airshed.sources.staging import Staging
from airshed.sources.state import JobState

# response_id alone is not unique, as numbering may restart in each sweep's landing directory.
_RESPONSE_KEY = [
    "response_id",
    *POINT_COLUMNS,
    "window_start",
    "window_end",
    "fetched_at",
]


def iter_pending_loads(
    responses_df: DataFrame, state: JobState, job_name: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the load ID and responses for each load that the job has not completed."""
    for load_id, keys_df in state.pending_loads(
        job_name, responses_df.select(_RESPONSE_KEY)
    ):
        yield load_id, responses_df.join(keys_df, _RESPONSE_KEY, "left_semi")


def stage_responses(
    responses_df: DataFrame, staging: Staging, state: JobState, load_id: int
) -> None:
    """Overwrite the staging area with the extracted readings, then validate the written data."""
    staging.replace(extract_readings(responses_df))
    check_load(staging.readings(), EXTRACT_SUITE, state, load_id)


def advance_fetch_cursor(responses_df: DataFrame, state: JobState) -> None:
    """Advance the fetch cursor to the latest ``window_end``, where the next sweep will start."""
    (max_window_end,) = responses_df.agg(F.max("window_end")).first()
    if max_window_end is not None:
        state.fetch_cursor.advance(max_window_end)


def extract_history(
    responses_df: DataFrame,
    staging: Staging,
    state: JobState,
    load_id: int | None = None,
) -> None:
    """Stage and validate the readings, advancing the fetch cursor only after both steps finish."""
    stage_responses(
        responses_df,
        staging,
        state,
        state.new_load_id() if load_id is None else load_id,
    )
    advance_fetch_cursor(responses_df, state)
