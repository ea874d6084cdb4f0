"""Column names shared by the feature tables, the models and their consumers."""

from collections.abc import Iterable

ZONE_DATE_KEYS = ["zone", "date"]

STATISTICS = ("min", "avg", "max")
TARGETS = tuple(f"price_{statistic}" for statistic in STATISTICS)
PREDICTIONS = tuple(f"pred_{statistic}" for statistic in STATISTICS)
TARGET_TO_PREDICTION = dict(zip(TARGETS, PREDICTIONS))
METRICS = (*(f"mae_{statistic}" for statistic in STATISTICS), "mae_overall")

WEATHER_MEASURES = ("temperature", "windspeed", "radiation")

# Role of the weather site in `zones.site`. Sites for other roles are in `zones.site_<role>`.
LOCAL_ROLE = "local"
# The five standard roles for additional sites. `sources.site_links` can add custom roles.
SITE_ROLES = ("de_north", "dk1", "dk2", "karlskrona", "stockholm")
# Each additional site contributes these aggregates as columns named `<mean>_<role>`.
ROLE_MEANS = ("mean_wind", "mean_radiation", "mean_temp")

# The 44 standard features, in model input order.
FEATURES = (
    "mean_temp",
    "min_temp",
    "max_temp",
    "mean_wind",
    "max_wind",
    "mean_wind_de_north",
    "mean_wind_dk1",
    "mean_wind_dk2",
    "mean_wind_karlskrona",
    "mean_wind_stockholm",
    "mean_radiation",
    "max_radiation",
    "mean_radiation_de_north",
    "mean_radiation_dk1",
    "mean_radiation_dk2",
    "price_de_lag1",
    "price_dk2_lag1",
    "price_se4_avg_lag1",
    "price_se4_avg_lag2",
    "price_se4_avg_lag7",
    "price_se4_min_lag1",
    "price_se4_max_lag1",
    "price_momentum",
    "price_volatility_7d",
    "residual_load_lag1",
    "residual_load",
    "hdd_linear",
    "hdd_cold_boost",
    "temp_gradient_se3_se4",
    "wind_variability",
    "radiation_variability",
    "nuclear_outage_se3",
    "ttf_price_lag1",
    "ttf_rolling_7d",
    "reservoir_norway_deviation",
    "reservoir_sweden_gwh",
    "reservoir_sweden_change",
    "is_workday",
    "month_sin",
    "month_cos",
    "day_of_year_sin",
    "day_of_year_cos",
    "dow_sin",
    "dow_cos",
)

# Columns kept in the training table for analysis only; they are not model inputs.
CONTEXT_COLUMNS = (
    "mean_radiation_karlskrona",
    "mean_radiation_stockholm",
    *(f"mean_temp_{role}" for role in SITE_ROLES),
    "reservoir_norway_fill_pct",
    "reservoir_norway_change",
)

TRAINING_VALUES = (*TARGETS, *FEATURES, *CONTEXT_COLUMNS)


def get_site_roles(zone_columns: Iterable[str]) -> list[str]:
    """Return the site roles defined by a zones table's `site_<role>` columns."""
    return [
        name.removeprefix("site_") for name in zone_columns if name.startswith("site_")
    ]


def get_custom_role_features(columns: Iterable[str]) -> list[str]:
    """Return the feature names for the custom roles found in `columns`, ordered by role."""
    prefix = f"{ROLE_MEANS[0]}_"
    roles = {
        name.removeprefix(prefix) for name in columns if name.startswith(prefix)
    }.difference(SITE_ROLES)
    return [f"{mean}_{role}" for role in sorted(roles) for mean in ROLE_MEANS]


def model_features(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the model inputs for a table with these columns: standard features, then custom role features."""
    return (*FEATURES, *get_custom_role_features(columns))
