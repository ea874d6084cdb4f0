"""Build the daily training table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltframe.columns import (
    ROLE_MEANS,
    TARGETS,
    TRAINING_VALUES,
    ZONE_DATE_KEYS,
    get_custom_role_features,
    model_features,
    get_site_roles,
)
from voltframe.features import areas, calendar, gas, neighbours, prices, water, weather
from voltframe.features.history import FeedHistory
from voltframe.features.prices import ZONE_WINDOW
from voltframe.functions.literals import literal
from voltframe.operators.joins import large_join
from voltframe.session import releasing_shuffles
from voltframe.workspace import materialize

# Days between a weekly reservoir reading and its publication.
WATER_PUBLICATION_LAG_DAYS = 4


def build_base_days(
    zones: DataFrame, priced_days: DataFrame, site_days: DataFrame
) -> DataFrame:
    """Return the days on which a configured zone has prices, local weather and extra-site weather.

    Lags and rolling windows are computed over these rows rather than calendar days.
    """
    return large_join(
        priced_days, weather.build_zone_weather(zones, site_days), ZONE_DATE_KEYS
    )


def build_daily_features(
    history: FeedHistory,
    volatility_includes_today: bool = True,
    publication_lag_days: int = 0,
) -> DataFrame:
    """Build all targets, features and `with_role_flags` columns for every base day. Some values may be null.

    Joins on zone and date run first, while the rollups are still partitioned by those keys. The as-of join then
    repartitions by zone, and every later window reuses that partitioning, so the wide rows are shuffled only once.

    Args:
        history: The cleaned feeds.
        volatility_includes_today: If False, exclude the current day's price from the volatility window.
        publication_lag_days: Number of days before a weekly reservoir reading becomes available.
    """
    zones = history.zones
    days = neighbours.build_targets_with_neighbour_lags(zones, history.price_days)
    days = build_base_days(zones, days, history.site_days)
    days = gas.with_gas_close(days, zones, history.gas_closes)

    reservoir_timelines = water.build_water_timelines(
        history.levels, history.storage, publication_lag_days
    )
    days = areas.add_area_features(days, zones, history.outages, *reservoir_timelines)
    days = weather.with_role_flags(days, zones)
    days = days.selectExpr(
        "*", weather.residual_load_column(), *weather.degree_day_columns()
    )
    days = days.selectExpr(
        "*",
        *prices.price_lag_columns(volatility_includes_today),
        *weather.variability_columns(ZONE_WINDOW),
        f"{ZONE_WINDOW.lag('residual_load')} AS residual_load_lag1",
    )
    days = calendar.add_calendar_features(
        gas.add_gas_features(days), history.inputs.holidays
    )
    flag_columns = (f"has_{role}" for role in get_site_roles(zones.columns))
    return days.selectExpr(
        *ZONE_DATE_KEYS,
        *TRAINING_VALUES,
        *get_custom_role_features(days.columns),
        *flag_columns,
    )


def training_rows(
    history: FeedHistory,
    volatility_includes_today: bool = True,
    publication_lag_days: int = 0,
) -> DataFrame:
    """Return the `build_daily_features` rows with no missing values. Dropped rows still count in later rows' windows."""
    days = build_daily_features(
        history, volatility_includes_today, publication_lag_days
    )
    missing_conditions = _missing_value_conditions(days)
    custom_roles_complete = " AND ".join(
        [
            "true",
            *(
                f"NOT ({missing_conditions[name]})"
                for name in get_custom_role_features(days.columns)
            ),
        ]
    )
    return (
        days.dropna(subset=TRAINING_VALUES)
        .where(custom_roles_complete)
        .selectExpr(*ZONE_DATE_KEYS, *missing_conditions)
    )


def build_materialized_training_rows(history: FeedHistory) -> DataFrame:
    """Build and materialize `training_rows`, since model fitting reads them several times."""
    return materialize_for_fitting(training_rows(history))


def materialize_for_fitting(rows: DataFrame) -> DataFrame:
    """Materialize training rows and release the upstream shuffle files, which are several times larger."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, "training")


def build_leak_free_rows(
    history: FeedHistory, publication_lag_days: int = WATER_PUBLICATION_LAG_DAYS
) -> DataFrame:
    """Build `training_rows` without data leakage from same-day prices or unpublished reservoir readings."""
    return training_rows(
        history,
        volatility_includes_today=False,
        publication_lag_days=publication_lag_days,
    )


def find_dropped_days(history: FeedHistory) -> DataFrame:
    """Return the days that `training_rows` drops, with the count and sorted names of their missing columns."""
    days = build_daily_features(history)
    missing_name_exprs = ", ".join(
        f"IF({is_missing}, {literal(name)}, NULL)"
        for name, is_missing in sorted(_missing_value_conditions(days).items())
    )
    with_missing_columns = days.selectExpr(
        *ZONE_DATE_KEYS, f"concat_ws(',', {missing_name_exprs}) AS missing_columns"
    )
    return with_missing_columns.where("missing_columns != ''").selectExpr(
        *ZONE_DATE_KEYS,
        "size(split(missing_columns, ',')) AS missing_count",
        "missing_columns",
    )


def build_feature_matrix(training: DataFrame) -> DataFrame:
    """Select the keys, targets and `features`, an array of the model inputs in a fixed order."""
    return training.selectExpr(
        *ZONE_DATE_KEYS,
        *TARGETS,
        f"array({', '.join(model_features(training.columns))}) AS features",
    )


def _missing_value_conditions(days: DataFrame) -> dict[str, str]:
    """Map each training column to a SQL predicate that is true when its value is missing.

    A null in a custom role's feature counts as missing only if the zone has a site for that role.
    """
    custom_features = get_custom_role_features(days.columns)
    roles = [
        name.removeprefix("has_") for name in days.columns if name.startswith("has_")
    ]
    flag_by_feature = {
        f"{mean}_{role}": f"has_{role}" for role in roles for mean in ROLE_MEANS
    }
    return {name: f"{name} IS NULL" for name in TRAINING_VALUES} | {
        name: f"{flag_by_feature[name]} AND {name} IS NULL" for name in custom_features
    }
