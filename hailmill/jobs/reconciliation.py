"""Check consistency between the layers of a lake.

Jobs publish their layers sequentially and can run independently, so an interrupted or skipped job
leaves a downstream layer describing trips that no longer exist.
"""

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.numbers import exact_sum, round_two_places
from hailmill.operators.documents import explode_index_summaries
from hailmill.operators.layouts import union_by_name
from hailmill.schema import FARE_COLUMN, PARTITION_KEYS
from hailmill.sources.lake import Lake

_STATUS = """CASE WHEN published_trips IS NULL THEN 'missing'
    WHEN published_trips = stored_trips AND published_revenue = stored_revenue THEN 'current'
    ELSE 'stale' END"""


def publication_check(lake: Lake) -> DataFrame:
    """Reconcile each document's trip count and revenue against the clean table.

    Returns one row per ``document`` type and period that has trips or a document; ``month`` is null
    for yearly types. ``status`` is ``current``, ``stale`` or ``missing``. The clean table is
    scanned once, reading only the fare column.
    """
    summary_cols = ("summary.total_trips", "summary.total_revenue")
    stats_exprs = (
        "statistics.total_trips",
        "statistics.total_revenue_usd AS total_revenue",
    )
    monthly_dfs = {
        "quality_report": lake.quality_reports.read().selectExpr(
            *PARTITION_KEYS, *stats_exprs
        ),
        "month_analysis": lake.month_documents.read().select(
            *PARTITION_KEYS, *summary_cols
        ),
    }
    yearly_dfs = {
        "year_analysis": lake.year_documents.read().select("year", *summary_cols),
        "index": explode_index_summaries(lake.index.read()),
    }
    published_dfs = [
        df.selectExpr(f"'{kind}' AS document", "*")
        for kind, df in (monthly_dfs | yearly_dfs).items()
    ]

    map_entries = [f"'{kind}', month" for kind in monthly_dfs] + [
        f"'{kind}', NULL" for kind in yearly_dfs
    ]
    stored_df = (
        lake.clean_trips.read()
        .groupBy(*PARTITION_KEYS)
        .agg(*aliased_columns(trips="count(*)", fares=exact_sum(FARE_COLUMN)))
        .selectExpr(
            "* EXCEPT (month)",
            f"explode(map({', '.join(map_entries)})) AS (document, month)",
        )
    )
    return (
        union_by_name([stored_df, *published_dfs])
        .groupBy("document", *PARTITION_KEYS)
        .agg(
            *aliased_columns(
                stored_trips="coalesce(sum(trips), 0)",
                published_trips="max(total_trips)",
                stored_revenue=round_two_places(f"coalesce({exact_sum('fares')}, 0D)"),
                published_revenue="max(total_revenue)",
            )
        )
        .select("*", *aliased_columns(status=_STATUS))
    )
