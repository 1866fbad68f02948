"""Dashboard metrics and tables, built from saved analysis documents without reading trip data.

A missing or unreadable document or section raises ``DocumentError``. The all-years overview is the
exception, as it requires only the index.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from hailmill.errors import DocumentError
from hailmill.operators import display, insights
from hailmill.operators.documents import explode_index_summaries, explode_section
from hailmill.sources.documents import AnalysisFolder
from hailmill.sources.lake import Lake

_HOURLY = "hourly_patterns"
_WEEKLY = "day_of_week_patterns"
_MONTHLY = "monthly_metrics"


class Dashboard:
    """A view of the documents in a lake or directory for one year, by default the latest indexed."""

    def __init__(
        self,
        documents: Lake | AnalysisFolder,
        year: int | None = None,
        weekend: Sequence[int] = insights.SATURDAY_SUNDAY,
    ):
        self._documents = documents
        self._chosen_year = year
        self._weekend = weekend

    @cached_property
    def summaries(self) -> DataFrame:
        """The yearly summaries from the index."""
        return explode_index_summaries(
            self._documents.index.load(sections=["yearly_summaries"])
        )

    @cached_property
    def available_years(self) -> list[int]:
        """The years in the index, in ascending order."""
        return [row.year for row in insights.available_years(self.summaries).collect()]

    @cached_property
    def year(self) -> int | None:
        """The selected year, falling back to the latest indexed year, or ``None`` if neither exists."""
        if self._chosen_year:
            return self._chosen_year
        latest_row = insights.get_latest_year(self.summaries).first()
        return latest_row and latest_row.year

    def overall_kpis(self) -> DataFrame:
        """Return the KPIs across all years."""
        return insights.overall_kpis(self.summaries)

    def section(self, name: str) -> DataFrame:
        """Explode an array section of the selected year's document into rows."""
        if self.year is None:
            raise DocumentError(
                f"the index at {self._documents.index.path()} lists no year"
            )
        return explode_section(self._year_document([name]), name)

    def year_headlines(self) -> DataFrame:
        """Return the selected year's hourly and weekly KPIs, or no rows if there is no year."""
        document_df = self._year_document([_HOURLY, _WEEKLY])
        hourly_df = explode_section(document_df, _HOURLY)
        weekly_df = explode_section(document_df, _WEEKLY)
        years_csv = ",".join(map(str, self.available_years))
        return insights.year_headlines(hourly_df, weekly_df, self._weekend).selectExpr(
            "year", f"'{years_csv}' AS available_years", "* EXCEPT (year)"
        )

    def year_overview(self) -> DataFrame:
        """Return the available metrics for each indexed year, tolerating missing or unreadable documents."""
        documents_df = self._documents.year_documents.read(skip_broken=True)
        return insights.year_overview(
            self.summaries, documents_df, self._weekend
        ).orderBy("year")

    def overview_page(self) -> dict[str, DataFrame]:
        """Return the overview table of available years."""
        return {"years": self.year_overview()}

    def home_page(self) -> dict[str, DataFrame]:
        """Return the overall KPIs and the annual summary table."""
        return {
            "overall": display.format_measures(self.overall_kpis()),
            "years": display.format_annual_table(self.summaries),
        }

    def monthly_page(self) -> dict[str, DataFrame]:
        """Return each year's average monthly run rate and the selected year's monthly actuals."""
        monthly_cols = (
            "year",
            "month",
            "total_trips",
            "total_revenue",
            "avg_fare",
            "shared_trip_rate",
        )
        return {
            "run rate": insights.compute_monthly_run_rate(self.summaries),
            "months": display.format_measures(self.section(_MONTHLY), *monthly_cols),
        }

    def hourly_page(self) -> dict[str, DataFrame]:
        """Return the selected year's peak hours, highest-fare hour and hourly metrics."""
        hourly_df = self.section(_HOURLY)
        return {
            "peak hours": display.format_measures(insights.peak_hours(hourly_df)),
            "highest fare": display.format_measures(
                insights.highest_fare_hour(hourly_df)
            ),
            "hours": display.format_hourly_table(hourly_df),
        }

    def weekly_page(self) -> dict[str, DataFrame]:
        """Return the selected year's weekday/weekend comparison and day-of-week metrics."""
        weekly_df = self.section(_WEEKLY)
        comparison_df = insights.weekday_vs_weekend(weekly_df, weekends=[self._weekend])
        return {
            "weekdays and weekend": display.format_measures(comparison_df),
            "days": display.format_weekly_table(weekly_df),
        }

    def _year_document(self, sections: Sequence[str]) -> DataFrame:
        if self.year is None:
            return self._documents.year_documents.read([])
        return self._documents.year_documents.load((self.year,), sections)
