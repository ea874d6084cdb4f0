"""Feed history tables, deduplicated by key, into which parsed payloads are merged.

Each stored row records its source payload and position. This gives the versions of a key a total order, so the
result doesn't depend on how the input is batched, ordered or replayed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltframe.features.prices import FIRST_ARRIVAL_ORDER
from voltframe.functions.numbers import finite_or_null
from voltframe.functions.times import utc_date
from voltframe.incremental.loads import new_rows
from voltframe.operators.day_rows import deduplicate_readings
from voltframe.operators.dedup import (
    NEWEST_FETCH_ORDER,
    OLDEST_FETCH_ORDER,
    first_row_per_key,
)
from voltframe.sinks.reports import quarantine
from voltframe.sinks.tables import Table, month_partition_expr
from voltframe.sources.payloads import Feed
from voltframe.sources.tables import SCHEMAS
from voltframe.workspace import cached, run_concurrently

_PAYLOAD_POSITION_COLUMNS = ("payload_id", "position")


@dataclass(frozen=True)
class MergeRule:
    """Defines which version of a row a history table keeps.

    Attributes:
        table: Name of the input table whose schema the history uses.
        keys: Key columns; the first identifies the series and the second the time.
        precedence: Sort order of versions. Ties prefer input-table rows, then the lowest payload id and position.
        partition_by: Partition expression of the history table.
        usable: SQL predicate that rows must satisfy to be merged.
    """

    table: str
    keys: Sequence[str]
    precedence: Sequence[str]
    partition_by: str | None = None
    usable: str = "true"

    def versions(self, rows: DataFrame) -> DataFrame:
        """Conform input-table or parsed rows to the history schema, nulling non-finite numbers and dropping unusable rows."""
        schema = SCHEMAS[self.table]
        value_exprs = (
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in schema.items()
        )
        lineage_exprs = (
            f"bigint({name if name in rows.columns else 'NULL'}) AS {name}"
            for name in _PAYLOAD_POSITION_COLUMNS
        )
        return rows.selectExpr(*value_exprs, *lineage_exprs).where(self.usable)

    def winners(self, versions: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the highest-precedence version."""
        return first_row_per_key(
            versions, self.keys, [*self.precedence, *_PAYLOAD_POSITION_COLUMNS]
        )

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Conform and deduplicate rows without merging them with a stored history."""
        return self.winners(self.versions(rows))

    def start(self, table: Table, rows: DataFrame) -> None:
        """Write the initial load of the history table."""
        table.overwrite(self.resolve(rows))


@dataclass(frozen=True)
class HourlyMergeRule(MergeRule):
    """Merge rule for readings keyed by series and `ts`, partitioned on the UTC date.

    Input-table rows are deduplicated by `fetch_order`. The initial load covers years of readings, so they are packed
    into rows spanning `hours` hours for the shuffle; see `day_rows`.
    """

    fetch_order: str = OLDEST_FETCH_ORDER
    hours: int = 24

    def start(self, table: Table, rows: DataFrame) -> None:
        """Write the initial load. The last shuffle partitions by date range, so unpacked readings need no reshuffle."""
        if any(name in rows.columns for name in _PAYLOAD_POSITION_COLUMNS):
            super().start(table, rows)
            return
        value_columns = [
            name for name, dtype in SCHEMAS[self.table].items() if dtype == "double"
        ]
        deduplicated = deduplicate_readings(
            self.versions(rows),
            self.keys[0],
            value_columns,
            self.fetch_order,
            self.hours,
            by_date=True,
        )
        table.overwrite(
            deduplicated.selectExpr(
                "*", *(f"bigint(NULL) AS {name}" for name in _PAYLOAD_POSITION_COLUMNS)
            ),
            gathered=True,
        )


class ResponseMergeRule(MergeRule):
    """Merge rule for full responses: the keys identify a request, and its top-ranked response replaces all others."""

    def winners(self, versions: DataFrame) -> DataFrame:
        """Return each request's top-ranked response, with one row per `ts`. Rows with a null `ts` collapse into one.

        Deduplicating by timestamp first bounds the size of the ranking window, however often a request was repeated.
        """
        order_by = [*self.precedence, "payload_id"]
        keyed = versions.selectExpr("*", "struct(ts) AS _period")
        deduplicated = first_row_per_key(
            keyed, [*self.keys, "_period"], [*order_by, "position"]
        )
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(order_by)})"
        return (
            deduplicated.selectExpr("*", f"{rank_expr} AS _age")
            .where("_age = 1")
            .drop("_period", "_age")
        )


class _ExchangeMergeRule(ResponseMergeRule):
    def versions(self, rows: DataFrame) -> DataFrame:
        """Null both `ts` and `price` if either is missing. Such rows only record that their response exists."""
        is_complete = "ts IS NOT NULL AND price IS NOT NULL"
        masked_exprs = (
            f"IF({is_complete}, {name}, NULL) AS {name}" for name in ("ts", "price")
        )
        return (
            super()
            .versions(rows)
            .selectExpr(
                *self.keys, *masked_exprs, "fetched_at", *_PAYLOAD_POSITION_COLUMNS
            )
        )


class DateRangeMergeRule(MergeRule):
    """Merge rule for feeds whose parsed rows are valid only within a range that depends on the run date.

    For each key, the top-ranked input-table row and the top-ranked parsed row are stored regardless of the range.
    Each payload is therefore parsed only once, and each run calls `within` to choose between the two rows.
    """

    def winners(self, versions: DataFrame) -> DataFrame:
        """Deduplicate by key and origin, keeping the highest-precedence version."""
        flagged = versions.selectExpr("*", "payload_id IS NULL AS _from_table")
        return first_row_per_key(
            flagged,
            [*self.keys, "_from_table"],
            [*self.precedence, *_PAYLOAD_POSITION_COLUMNS],
        ).drop("_from_table")

    def within(self, history: DataFrame, range_predicate: str) -> DataFrame:
        """Deduplicate the output of `HistoryTable.read` by key, ignoring parsed rows outside the range."""
        candidates = history.where(f"origin = 'table' OR {range_predicate}")
        return first_row_per_key(
            candidates, self.keys, [*self.precedence, "origin = 'payload'"]
        )


PRICES = HourlyMergeRule(
    "prices",
    ["zone", "ts"],
    FIRST_ARRIVAL_ORDER,
    month_partition_expr(utc_date("ts")),
    "price_eur_mwh IS NOT NULL",
)
WEATHER = HourlyMergeRule(
    "weather",
    ["site", "ts"],
    [NEWEST_FETCH_ORDER],
    month_partition_expr(utc_date("ts")),
    fetch_order=NEWEST_FETCH_ORDER,
    hours=12,
)
GAS_QUOTES = MergeRule(
    "gas_quotes", ["ticker", "trade_date"], [NEWEST_FETCH_ORDER], "year(trade_date)"
)
RESERVOIR_LEVELS = DateRangeMergeRule(
    "reservoir_levels", ["area", "week_date"], [OLDEST_FETCH_ORDER], "year(week_date)"
)
RESERVOIR_NORMS = MergeRule(
    "reservoir_norms", ["area", "week_number"], [OLDEST_FETCH_ORDER]
)
STORED_ENERGY = MergeRule(
    "stored_energy", ["area", "week_date"], [OLDEST_FETCH_ORDER], "year(week_date)"
)
WEATHER_FORECASTS = ResponseMergeRule(
    "weather_forecasts", ["site"], [NEWEST_FETCH_ORDER]
)
FORECAST_ISSUES = ResponseMergeRule(
    "weather_forecasts",
    ["site", "fetched_at"],
    [],
    month_partition_expr(utc_date("fetched_at")),
)
AREA_PRICES = _ExchangeMergeRule(
    "area_prices",
    ["zone", "delivery_date", "currency"],
    [NEWEST_FETCH_ORDER],
    month_partition_expr("delivery_date"),
)


class HistoryTable:
    """A history table maintained by a `MergeRule` and stored under the rule's table name."""

    def __init__(self, spark: SparkSession, output_dir: str, rule: MergeRule) -> None:
        self._rule = rule
        self.table = Table(
            spark,
            f"{output_dir}/{rule.table}",
            rule.partition_by,
            sort_by=rule.keys[:2],
        )

    def seed(self, rows: DataFrame) -> None:
        """Run the initial load, unless the table already exists."""
        if not self.table.exists():
            self.update(rows)

    def update(self, rows: DataFrame) -> None:
        """Merge input-table rows or parsed rows into the history. Only the affected keys are written."""
        if self.table.exists():
            self.table.merge(
                self._rule.versions(rows), self._rule.keys, self._rule.winners
            )
        else:
            self._rule.start(self.table, rows)

    def read(self) -> DataFrame:
        """Read the history, with `origin` set to 'table' for input-table rows and 'payload' for parsed rows."""
        return (
            self.table.read()
            .selectExpr("*", "IF(payload_id IS NULL, 'table', 'payload') AS origin")
            .drop(*_PAYLOAD_POSITION_COLUMNS)
        )


def ingest_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    history: HistoryTable,
    output_dir: str,
) -> DataFrame:
    """Merge a feed's payloads into its history, which is seeded from the input table, and quarantine invalid payloads.

    Payload files ingested by an earlier run are skipped.
    """
    table_name = history.table.name
    ledger = Table(spark, f"{history.table.path}/ledger")
    with new_rows(spark, data_dir, ["payloads"], ledger) as inputs, cached(
        feed.screen(inputs.payloads)
    ) as validated:
        run_concurrently(
            spark,
            lambda: history.seed(inputs.table(table_name)),
            lambda: quarantine(validated, output_dir, table_name),
        )
        history.update(feed.flatten(validated))
    return history.read()
