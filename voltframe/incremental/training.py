"""Incremental updates of the training table that avoid reprocessing the hourly history."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from voltframe.columns import ZONE_DATE_KEYS, get_site_roles
from voltframe.features import gas
from voltframe.features.history import FeedHistory
from voltframe.features.prices import ZONE_WINDOW
from voltframe.features.training import training_rows
from voltframe.functions.literals import literal
from voltframe.functions.times import local_date
from voltframe.incremental.days import stored_price_days, stored_site_days
from voltframe.operators.joins import salted_join
from voltframe.operators.rollups import aggregate
from voltframe.sinks.tables import Table, month_partition_expr
from voltframe.sources.tables import Inputs
from voltframe.workspace import run_concurrently, materialize

TRAINING_FEEDS = (
    "prices",
    "weather",
    "outages",
    "gas_quotes",
    "reservoir_levels",
    "reservoir_norms",
    "stored_energy",
)

_MIN_DATE = "DATE '1900-01-01'"
# Number of preceding rows needed by the longest feature lag or window.
_WINDOW_ROWS = 7
# How long before the median stale date a partial rebuild starts. Only affects which zones qualify for one.
_LOOKBACK_PERIOD = timedelta(days=42)


class TrainingTable:
    """The training table, built from stored daily price and weather aggregates. Holidays are assumed not to change.

    A digest of each zone's link columns is stored with the table, and the zone is rebuilt when its digest changes.
    """

    def __init__(self, spark: SparkSession, output_dir: str, time_zone: str) -> None:
        self._spark = spark
        self._time_zone = time_zone
        self.table = Table(
            spark, f"{output_dir}/training_by_month", month_partition_expr("date")
        )
        self._built_with = Table(spark, f"{self.table.path}/links")
        self._price_days = stored_price_days(
            spark, f"{self.table.path}/basis", time_zone
        )
        self._site_days = stored_site_days(spark, f"{self.table.path}/basis", time_zone)

    def update(self, batch: Inputs, all_inputs: Inputs) -> None:
        """Ingest a batch and rebuild the affected training rows.

        Args:
            batch: The newly fetched rows.
            all_inputs: All rows fetched so far, including the batch. Only the daily and weekly feeds are read.
        """
        run_concurrently(
            self._spark,
            lambda: self._price_days.update(batch.prices),
            lambda: self._site_days.update(batch.weather),
        )
        link_digests = _compute_link_digests(all_inputs.zones)
        if self._built_with.exists():
            changed_links = (
                link_digests.union(self._built_with.read())
                .groupBy("zone", "digest")
                .count()
                .where("count = 1")
            )
            stale = stale_zones(batch, self._time_zone).union(
                changed_links.selectExpr("zone", _MIN_DATE)
            )
            stale = aggregate(stale, ["zone"], "min(stale_from) AS stale_from")
            self._rebuild(all_inputs, materialize(stale, "stale-zones"))
        else:
            self.table.overwrite(self._build(all_inputs))
        self._built_with.overwrite(link_digests)

    def _build(self, all_inputs: Inputs, start: date | None = None) -> DataFrame:
        """Build the training rows, ignoring prices, weather and gas quotes before `start`."""
        price_days, site_days = self._price_days.table.read(), self._site_days.read()
        if start:
            price_days, site_days = (
                df.where(f"date >= {literal(start)}") for df in (price_days, site_days)
            )
            all_inputs = all_inputs.replacing(
                gas_quotes=all_inputs.gas_quotes.where(
                    f"trade_date >= {literal(start)}"
                )
            )
        return training_rows(
            FeedHistory(all_inputs, self._time_zone, price_days, site_days)
        )

    def _build_stale(self, all_inputs: Inputs, stale: DataFrame) -> DataFrame:
        """Build rows for the stale zones, correct from each zone's `stale_from` onward. Most need only recent weeks."""
        start = (
            stale.selectExpr("percentile_approx(stale_from, 0.5)").first()[0]
            - _LOOKBACK_PERIOD
        )
        partial_zones = materialize(
            filter_zones_with_full_lookback(
                self.table.read(), all_inputs, stale, start
            ),
            "short-rebuilds",
        )
        rebuilt_dfs = [
            self._build(
                all_inputs.replacing(
                    zones=all_inputs.zones.join(zones, "zone", "left_semi")
                ),
                build_start,
            )
            for zones, build_start in (
                (partial_zones, start),
                (stale.join(partial_zones, "zone", "left_anti"), None),
            )
            if not zones.isEmpty()
        ]
        return reduce(DataFrame.unionByName, rebuilt_dfs)

    def _rebuild(self, all_inputs: Inputs, stale: DataFrame) -> None:
        """Replace each stale zone's rows from `stale_from` onward, covering inserts, updates and deletes in one write."""
        stale_months = self.table.partitions_of(stale.selectExpr("stale_from AS date"))
        if not stale_months:
            return
        months = [
            month for month in self.table.partitions() if month >= stale_months[0]
        ]
        rebuilt = self._build_stale(all_inputs, stale)
        stored = self.table.read(months)
        updates, outdated = (
            df.join(stale, "zone").where("date >= stale_from")
            for df in (rebuilt, stored)
        )
        self.table.upsert(updates.drop("stale_from"), ZONE_DATE_KEYS, dropped=outdated)


def stale_zones(batch: Inputs, time_zone: str) -> DataFrame:
    """Return the zones that a batch can affect, with the earliest affected date as `stale_from`.

    Lags, windows and forward fills only look back, so earlier dates are unaffected. A reservoir norm applies to its
    week in every year, so it invalidates the full history.
    """
    min_date_expr = local_date("min(ts)", time_zone)
    feed_specs = [
        (batch.prices, "zone", min_date_expr),
        (batch.weather, "site", min_date_expr),
        (batch.outages, "area", "min(start_date)"),
        (batch.gas_quotes, "ticker", "min(trade_date)"),
        (batch.reservoir_levels, "area", "min(week_date)"),
        (batch.reservoir_norms, "area", f"min({_MIN_DATE})"),
        (batch.stored_energy, "area", "min(week_date)"),
    ]
    changed_series = reduce(
        DataFrame.union,
        (
            aggregate(
                df, [f"'{kind}' AS kind", f"{kind} AS series"], f"{date_expr} AS day"
            )
            for df, kind, date_expr in feed_specs
        ),
    )
    link_structs = ", ".join(
        f"struct('{kind}' AS kind, {column} AS series)"
        for column, kind in _get_link_columns(batch.zones).items()
    )
    dependencies = batch.zones.selectExpr("zone", f"inline(array({link_structs}))")
    affected = salted_join(dependencies, changed_series, ["kind", "series"])
    return aggregate(
        affected.where("day IS NOT NULL"), ["zone"], "min(day) AS stale_from"
    )


def filter_zones_with_full_lookback(
    stored: DataFrame, all_inputs: Inputs, stale: DataFrame, start: date
) -> DataFrame:
    """Return the stale zones whose rows from `stale_from` onward don't depend on any of their days before `start`.

    A zone qualifies if it has enough stored rows between the two dates to fill every window. The gas close is
    forward-filled without limit, so rows are counted only from the first one with its own close, unless the ticker
    has no close before `start`.
    """
    start_predicate = f"date >= {literal(start)}"
    zones = all_inputs.zones.selectExpr("zone", "ticker")
    closes = gas.gas_closes(all_inputs.gas_quotes).where("ttf_close IS NOT NULL")
    tickers_with_prior_close = (
        closes.where(f"NOT ({start_predicate})").selectExpr("ticker").distinct()
    )
    zones_with_prior_close = salted_join(
        zones, tickers_with_prior_close, ["ticker"], "left_semi"
    ).selectExpr("zone", "true AS carries")
    lookback_days = (
        stored.where(start_predicate)
        .select(ZONE_DATE_KEYS)
        .join(stale, "zone")
        .where("date < stale_from")
    )
    with_close = gas.with_gas_close(
        lookback_days, zones, closes.where(start_predicate)
    ).join(zones_with_prior_close, "zone", "left")
    flagged = with_close.selectExpr(
        *ZONE_DATE_KEYS,
        f"carries IS NULL OR {ZONE_WINDOW.running('count(ttf_close)')} > 0 AS settled",
    )
    day_counts = aggregate(
        flagged.where("settled"), ["zone"], "count(DISTINCT date) AS days"
    )
    return day_counts.where(f"days >= {_WINDOW_ROWS}").select("zone")


def _get_link_columns(zones: DataFrame) -> dict[str, str]:
    """Map each column that links a zone to a series to the kind of series it references."""
    site_columns = ("site", *(f"site_{role}" for role in get_site_roles(zones.columns)))
    zone_columns = ("zone", "zone_de", "zone_dk2")
    return (
        dict.fromkeys(zone_columns, "zone")
        | dict.fromkeys(site_columns, "site")
        | {"area": "area", "ticker": "ticker"}
    )


def _compute_link_digests(zones: DataFrame) -> DataFrame:
    """Hash each zone's link columns. `to_json` omits nulls, so a new site role only affects the zones that use it."""
    return zones.selectExpr(
        "zone",
        f"md5(to_json(struct({', '.join(sorted(_get_link_columns(zones)))}))) AS digest",
    )
