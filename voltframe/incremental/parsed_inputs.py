"""Build a full set of input tables from raw landed payloads."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from voltframe.config import RunConfig
from voltframe.incremental import histories
from voltframe.sinks.reports import quarantine
from voltframe.sources import csv_feeds, json_feeds, xml_feeds
from voltframe.sources.payloads import Feed, validate_feeds, select_feed
from voltframe.sources.tables import SCHEMAS, Inputs
from voltframe.workspace import Materializer, run_concurrently, materialize


def build_inputs_from_payloads(
    inputs: Inputs,
    output_dir: str,
    config: RunConfig,
    materializer: Materializer = materialize,
) -> Inputs:
    """Rebuild every fetched table and the zones' `addon` column from the payloads, and quarantine invalid payloads.

    Payloads are read and parsed once for all feeds. Ties between payloads with the same fetch time are broken here by
    the lowest id, so the resulting tables contain no conflicts.
    """
    feed_transforms = _get_feed_transforms(inputs.zones, config)
    feeds = {name: feed for name, (feed, _) in feed_transforms.items()}
    validated = materializer(
        validate_feeds(inputs.payloads, feeds), "screened-payloads"
    )

    def build_table(name: str) -> DataFrame:
        feed, transform = feed_transforms[name]
        return materializer(
            transform(feed.flatten(select_feed(validated, name, feed))).selectExpr(
                *SCHEMAS[name]
            ),
            name,
        )

    build_tasks = (partial(build_table, name) for name in feed_transforms)
    *tables, _ = run_concurrently(
        validated.sparkSession,
        *build_tasks,
        lambda: quarantine(validated, output_dir, "payloads"),
    )
    return inputs.replacing(**dict(zip(feed_transforms, tables)))


def _get_feed_transforms(
    zones: DataFrame, config: RunConfig
) -> dict[str, tuple[Feed, Callable[[DataFrame], DataFrame]]]:
    """Map each input table to its source feed and the transform that builds the table from the feed's rows."""
    return {
        "prices": (xml_feeds.PRICES, histories.PRICES.resolve),
        "weather": (json_feeds.weather("weather"), histories.WEATHER.resolve),
        "weather_forecasts": (
            json_feeds.weather("weather_forecast"),
            histories.WEATHER_FORECASTS.resolve,
        ),
        "area_prices": (json_feeds.EXCHANGE_RESPONSES, _get_latest_exchange_response),
        "outages": (xml_feeds.OUTAGES, lambda notices: notices),
        "gas_quotes": (csv_feeds.GAS_BARS, histories.GAS_QUOTES.resolve),
        "reservoir_levels": (
            json_feeds.reservoir_levels(config.history_start, config.run_date),
            histories.RESERVOIR_LEVELS.resolve,
        ),
        "reservoir_norms": (
            json_feeds.RESERVOIR_NORMS,
            histories.RESERVOIR_NORMS.resolve,
        ),
        "stored_energy": (xml_feeds.STORAGE, histories.STORED_ENERGY.resolve),
        "zones": (json_feeds.TARIFFS, partial(_with_current_addon, zones)),
    }


def _get_latest_exchange_response(entries: DataFrame) -> DataFrame:
    """Return the priced entries of the latest response to each request.

    Only means and counts are computed from a response, so an entry's position can serve as a surrogate timestamp.
    """
    with_surrogate_ts = entries.selectExpr(
        "* EXCEPT (ts)", "timestamp_seconds(position) AS ts"
    )
    return histories.AREA_PRICES.resolve(with_surrogate_ts).where("price IS NOT NULL")


def _with_current_addon(zones: DataFrame, settings: DataFrame) -> DataFrame:
    return zones.drop("addon").join(
        json_feeds.get_latest_tariffs(settings), "zone", "left"
    )
