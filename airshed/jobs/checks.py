"""Run data quality suites as a step within a job or as a standalone job."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airshed.functions.clock import utc_date
from airshed.operators.quality import Suite, offending_values, validate
from airshed.schemas import VERDICT_SCHEMA
from airshed.session import run_concurrently
from airshed.sources.files import Folder
from airshed.sources.state import JobState
from airshed.sources.tables import Table

logger = logging.getLogger(__name__)

_VIOLATION_SCHEMA = "suite STRING, rule STRING, value STRING, row_count BIGINT"


def check_load(
    readings_df: DataFrame,
    suite: Suite,
    state: JobState,
    load_id: int,
    per_day: bool = False,
) -> None:
    """Validate a load and store the results. Failed rules are logged but don't fail the job."""
    date_col = utc_date("dt") if per_day else lit(None).cast("date")
    results_df = validate(
        readings_df.withColumn("date", date_col), suite, by=["date"] if per_day else []
    )
    # Safe to collect to the driver: at most one row per rule and day.
    arrow_results = results_df.withColumn("load_id", lit(load_id)).toArrow()
    state.verdicts.replace_partitions(
        readings_df.sparkSession.createDataFrame(arrow_results).coalesce(1)
    )
    result_rows = arrow_results.select(
        ["rule", "success", "unexpected_count"]
    ).to_pylist()
    for rule in suite.rules:
        failures = [
            row
            for row in result_rows
            if row["rule"] == rule.name and not row["success"]
        ]
        if violation_count := sum(failure["unexpected_count"] for failure in failures):
            days_suffix = f" on {len(failures)} days" if per_day else ""
            logger.warning(
                "Load %d: %d rows%s break %s",
                load_id,
                violation_count,
                days_suffix,
                rule.name,
            )


def run_checkpoint(
    checks: Sequence[tuple[DataFrame, Suite]], output_dir: Folder
) -> DataFrame:
    """Run each suite on its dataset and return the stored validation results.

    Two tables are written to ``output_dir``: ``verdicts`` holds the results, and
    ``offending_values`` holds every value that violated a rule.
    """
    results_table = Table(output_dir / "verdicts", VERDICT_SCHEMA)
    violations_table = Table(output_dir / "offending_values", _VIOLATION_SCHEMA)
    results_df = reduce(DataFrame.unionByName, (validate(*check) for check in checks))
    violations_df = reduce(
        DataFrame.unionByName, (offending_values(*check) for check in checks)
    )
    run_concurrently(
        output_dir.spark,
        lambda: results_table.overwrite(results_df),
        lambda: violations_table.overwrite(violations_df),
    )
    return results_table.read()
