"""End-to-end pipeline from raw monthly files to overall KPIs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hailmill.jobs.analysis import analyse_all
from hailmill.jobs.cleaning import backfill
from hailmill.jobs.dashboard import Dashboard
from hailmill.operators.cleaning import DEFAULT_RULES, CleaningRules
from hailmill.periods import DEFAULT_YEARS, Month
from hailmill.sources.lake import Lake

STAGES = ("cleaning", "analysis", "figures")


class EndToEndRun(NamedTuple):
    """The overall KPIs and the error for each month or year that failed."""

    figures: DataFrame
    errors: dict[Month | int, str]


def run_end_to_end(
    lake: Lake,
    years: Sequence[int] = DEFAULT_YEARS,
    start_at: str = STAGES[0],
    rules: CleaningRules = DEFAULT_RULES,
) -> EndToEndRun:
    """Run cleaning and analysis, then compute the overall KPIs from the saved index.

    The stages share state only through the lake, so a run can start at any of them.
    """
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {', '.join(STAGES)}")
    stages = STAGES[STAGES.index(start_at) :]
    errors = {}
    if "cleaning" in stages:
        errors |= backfill(lake, years, rules).errors
    if "analysis" in stages:
        errors |= analyse_all(lake, years)
    return EndToEndRun(Dashboard(lake).overall_kpis(), errors)
