"""Metrics for rider charges, operator revenue, driver pay and service usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_HOUR, TRIP_SECONDS
from hailmill.functions.numbers import exact_mean, exact_sum, percent, safe_divide
from hailmill.functions.text import OPERATOR
from hailmill.operators.ranking import quantile, rank_distinct_values
from hailmill.schema import FARE_COLUMN, PARTITION_KEYS, RIDER_CHARGE_COLUMNS

# Lower bounds of the distance bands, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)


def compute_charge_breakdown(trips: DataFrame) -> DataFrame:
    """Sum the fare and each charge per month. The total excludes the ``bcf`` levy."""
    amount_columns = (FARE_COLUMN, *RIDER_CHARGE_COLUMNS)
    monthly_totals = trips.groupBy(*PARTITION_KEYS).agg(
        *aliased_columns(
            total_trips="count(*)",
            **{name: exact_sum(name) for name in (*amount_columns, "bcf")},
        )
    )
    total = f"({' + '.join(f'coalesce({name}, 0D)' for name in amount_columns)})"
    return monthly_totals.select(
        "*",
        *aliased_columns(total_amount=total, avg_total_amount=f"{total} / total_trips"),
    )


def compute_driver_pay_metrics(trips: DataFrame) -> DataFrame:
    """Compute driver pay per operator and year, in total and relative to fares, miles and hours."""
    total_pay = exact_sum("driver_pay")
    return trips.groupBy("year", *aliased_columns(operator=OPERATOR)).agg(
        *aliased_columns(
            total_trips="count(*)",
            total_pay=total_pay,
            pay_to_fare=safe_divide(total_pay, exact_sum(FARE_COLUMN)),
            pay_per_mile=safe_divide(total_pay, exact_sum("trip_miles")),
            pay_per_hour=safe_divide(total_pay, f"sum({TRIP_SECONDS}) / 3600"),
            trips_paid_above_fare=f"count_if(driver_pay > {FARE_COLUMN})",
        )
    )


def compute_distance_band_metrics(
    trips: DataFrame, bands: Sequence[int] = DISTANCE_BANDS
) -> DataFrame:
    """Compute trip count, fare and tip metrics per year and distance band."""
    cases = [
        f"WHEN trip_miles >= {low:d} THEN {low:d}"
        for low in sorted(bands, reverse=True)
    ]
    return trips.groupBy(
        "year", *aliased_columns(from_miles=f"CASE {' '.join(cases)} END")
    ).agg(
        *aliased_columns(
            total_trips="count(*)",
            avg_fare=exact_mean(FARE_COLUMN),
            fare_per_mile=safe_divide(exact_sum(FARE_COLUMN), exact_sum("trip_miles")),
            tipped_share=safe_divide("count_if(tips > 0)", "count(tips)"),
            avg_tips=exact_mean("tips"),
        )
    )


def fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact fare quartiles and the 95th percentile per year and hour of the day."""
    group_keys = ["year", "hour"]
    ranked_fares = rank_distinct_values(
        trips.select("*", *aliased_columns(hour=PICKUP_HOUR)),
        group_keys,
        FARE_COLUMN,
        block_width=5,
    )
    return ranked_fares.groupBy(*group_keys).agg(
        *aliased_columns(
            total_trips="sum(n)",
            p25=quantile(0.25),
            p50=quantile(0.5),
            p75=quantile(0.75),
            p95=quantile(0.95),
        )
    )


def compute_operator_share(trips: DataFrame) -> DataFrame:
    """Compute each operator's monthly share of trips and revenue, and its rank by trip count."""
    totals = trips.groupBy(*PARTITION_KEYS, *aliased_columns(operator=OPERATOR)).agg(
        *aliased_columns(total_trips="count(*)", total_revenue=exact_sum(FARE_COLUMN))
    )
    month_window = "PARTITION BY year, month"
    return totals.select(
        "*",
        *aliased_columns(
            trip_share=f"total_trips / sum(total_trips) OVER ({month_window})",
            revenue_share=safe_divide(
                "total_revenue", f"sum(total_revenue) OVER ({month_window})"
            ),
            trip_rank=f"rank() OVER ({month_window} ORDER BY total_trips DESC)",
        ),
    )


def compute_service_flag_rates(trips: DataFrame) -> DataFrame:
    """Compute monthly requests and match rates for shared and wheelchair-accessible rides."""
    agg_exprs = {"total_trips": "count(*)"}
    for service in ("shared", "wav"):
        requests = f"count_if({service}_request_flag)"
        matches = f"count_if({service}_request_flag AND {service}_match_flag)"
        agg_exprs[f"{service}_requests"] = requests
        agg_exprs[f"{service}_matches"] = matches
        agg_exprs[f"{service}_match_rate"] = percent(matches, requests)
    return trips.groupBy(*PARTITION_KEYS).agg(
        *aliased_columns(
            **agg_exprs, access_a_ride_trips="count_if(access_a_ride_flag)"
        )
    )


def decompose_revenue_change(trips: DataFrame) -> DataFrame:
    """Decompose the year-over-year revenue change into volume, price and mix effects.

    Volume is the change in trip count at the previous year's mean fare. Price is the revenue change
    due to changed mean fares on routes present in both years, at current trip counts. Mix is the
    residual. A year is omitted if the previous year has no trips. The window functions run on
    aggregated data: one row per route and year, then one row per year.
    """

    def previous_year_expr(value: str, partition_clause: str = "") -> str:
        window_frame = "ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
        return f"max({value}) OVER ({partition_clause} {window_frame})"

    route_totals = trips.groupBy("year", "pulocationid", "dolocationid").agg(
        *aliased_columns(trips="count(*)", revenue=exact_sum(FARE_COLUMN))
    )
    previous_fare = previous_year_expr(
        "revenue / trips", "PARTITION BY pulocationid, dolocationid"
    )
    yearly_totals = (
        route_totals.select("*", *aliased_columns(old_fare=previous_fare))
        .groupBy("year")
        .agg(
            *aliased_columns(
                trips="sum(trips)",
                revenue=exact_sum("revenue"),
                matched_trips="sum(IF(old_fare IS NULL, 0, trips))",
                at_new_fares=exact_sum("IF(old_fare IS NULL, 0D, revenue)"),
                at_old_fares=exact_sum("coalesce(old_fare * trips, 0D)"),
            )
        )
        .select(
            "*",
            *aliased_columns(
                old_trips=previous_year_expr("trips"),
                old_revenue=previous_year_expr("revenue"),
            ),
        )
    )
    return yearly_totals.filter("old_trips IS NOT NULL").select(
        "year",
        *aliased_columns(
            revenue_change="revenue - old_revenue",
            volume_effect="(trips - old_trips) * old_revenue / old_trips",
            price_effect="at_new_fares - at_old_fares",
            mix_effect="revenue_change - volume_effect - price_effect",
        ),
        "matched_trips",
        *aliased_columns(fare_index=safe_divide("at_new_fares", "at_old_fares")),
    )
