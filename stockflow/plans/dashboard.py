"""Dashboard requests: one slice of the daily table, every tab's figures.

A request names regions, products, a date range and a grain. The slice is
applied to the daily table first (the supply gap keeps the value computed over
the whole table). Each tab is a stack of small result tables in report form.

The tables of a tab share three small extracts of the slice (``extracts``): sums per
month, sums per day, and the rows above capacity or out of stock. Stored once,
they leave the stock correlation as the only table that reads the slice itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators import causes, delivery, gold, inventory, rollup
from stockflow.plans.report import stack, to_report


@dataclass(frozen=True)
class Request:
    """One dashboard request: a slice of the daily table and a period grain."""

    regions: Sequence[str] | None = ("NA", "EU")
    products: Sequence[str] | None = ("A", "B")
    start: str | None = "2024-04-01"
    end: str | None = "2024-09-30"
    grain: str = "quarter"

    def slice(self, daily: DataFrame) -> DataFrame:
        return gold.filter_slice(daily, self.regions, self.products, self.start, self.end)


def extracts(sliced: DataFrame) -> dict[str, DataFrame]:
    """What the tabs read instead of the whole slice; each is far smaller."""
    flagged = sliced.where(F.col("overflow_flag") | F.col("stockout_flag"))
    return {
        "months": rollup.by_month(sliced),
        "days": rollup.by_day(sliced),
        "flagged": flagged.select("date", "region", "product", "stock_level", "overflow_flag", "stockout_flag"),
    }


def problem_tab(
    sliced: DataFrame, grain: str = "quarter", sla_days: int = 5, parts: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Delivery tab: headline KPIs, ranked period trend, product ranking, product x region matrix."""
    months = (parts or extracts(sliced))["months"]
    return stack(
        [
            to_report(delivery.delivery_kpis(months, sla_days), "delivery_kpis"),
            to_report(delivery.otif_period_ranking(months, grain), "otif_period_ranking", ["period"]),
            to_report(
                delivery.otif_by(months, ["product"], digits=1, with_delay=False).select(
                    "product", "otif_pct"
                ),
                "otif_by_product",
                ["product"],
            ),
            to_report(delivery.otif_matrix(months), "otif_matrix", ["product", "region"]),
        ]
    )


def stock_tab(sliced: DataFrame, grain: str = "quarter", parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stock tab: imbalance KPIs, worst region, heat maps, donors, pairs, correlations."""
    parts = parts or extracts(sliced)
    months, flagged = parts["months"], parts["flagged"]
    events = inventory.imbalance_events(flagged)
    return stack(
        [
            to_report(inventory.imbalance_kpis(flagged), "imbalance_kpis"),
            to_report(inventory.stockout_days_by_region(parts["days"]), "stockout_days_by_region", ["region"]),
            to_report(
                inventory.flag_rate_by_region_period(months, "stockout", grain),
                "stockout_rate_by_region_period",
                ["region", "period"],
            ),
            to_report(
                inventory.flag_rate_by_region_period(months, "overflow", grain),
                "overflow_rate_by_region_period",
                ["region", "period"],
            ),
            to_report(
                inventory.imbalance_by_donor(flagged), "imbalance_by_donor", ["product", "overflow_region"]
            ),
            to_report(
                inventory.imbalance_by_pair(events),
                "imbalance_by_pair",
                ["product", "overflow_region", "stockout_region"],
            ),
            to_report(
                inventory.stock_correlation(sliced), "stock_correlation", ["product", "region_a", "region_b"]
            ),
        ]
    )


def causes_tab(
    sliced: DataFrame, exposure: DataFrame, grain: str = "quarter", parts: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Root-cause tab: delay KPIs, same-day split, stockout vs delay by period, what-if."""
    parts = parts or extracts(sliced)
    months = parts["months"]
    return stack(
        [
            to_report(causes.delay_kpis(parts["days"]), "delay_kpis"),
            to_report(causes.otif_by_same_day_stockout(months), "otif_by_same_day_stockout"),
            to_report(causes.stockout_delay_by_period(months, grain), "stockout_delay_by_period", ["period"]),
            to_report(
                inventory.stockout_by_product_period(months, grain),
                "stockout_by_product_period",
                ["product", "period"],
            ),
            to_report(causes.stockout_free_otif(months, exposure), "stockout_free_otif"),
        ]
    )


def recommendations_tab(sliced: DataFrame, parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Promise scenarios for the slice: OTIF under longer delivery promises."""
    return to_report(causes.sla_scenarios((parts or extracts(sliced))["months"]), "sla_scenarios", ["sla_days"])


def dashboard_request(
    daily: DataFrame, exposure: DataFrame, request: Request = Request(), parts: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Every tab of one request as one report, each row tagged with its tab."""
    sliced, grain = request.slice(daily), request.grain
    parts = parts or extracts(sliced)
    tabs = {
        "problem": problem_tab(sliced, grain, parts=parts),
        "stock": stock_tab(sliced, grain, parts),
        "causes": causes_tab(sliced, exposure, grain, parts),
        "recommendations": recommendations_tab(sliced, parts),
    }
    return stack(
        [df.select(F.lit(name).alias("tab"), *df.columns) for name, df in tabs.items()]
    )
