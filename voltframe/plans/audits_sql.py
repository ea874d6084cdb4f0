"""DuckDB reference queries for the audit jobs with exact results, using the default configuration."""

from voltframe.columns import FEATURES, WEATHER_MEASURES
from voltframe.plans.exchange_sql import OFFICIAL_PRICES, RUN_DATE
from voltframe.plans.features_sql import TRAINING_FEATURES
from voltframe.plans.prices_sql import DEDUP_PRICES, MARKET_DATE
from voltframe.plans.weather_sql import CLEAN_WEATHER, READING_COLUMNS

_UTC_DATE = "CAST(timezone('UTC', ts) AS DATE)"


def _input_count_sql(
    table: str, join_key: str, record_key: str, date_expr: str, lag_days: int = 0
) -> str:
    return f"""
    SELECT zones.zone, '{table}' AS input_name, count(day) AS records, min(day) AS first_date, max(day) AS last_date,
           CAST({RUN_DATE} - max(day) AS INTEGER) AS age_days
    FROM zones
    LEFT JOIN (SELECT DISTINCT {join_key} AS series, {record_key}, {date_expr} AS day FROM {table})
           ON series = zones.{join_key} AND day BETWEEN {RUN_DATE} - 1095 AND {RUN_DATE} - {lag_days}
    GROUP BY zones.zone
    """


RUN_INPUT_COUNTS = " UNION ALL ".join(
    [
        _input_count_sql("prices", "zone", "ts", _UTC_DATE),
        _input_count_sql("weather", "site", "ts", _UTC_DATE, lag_days=5),
        _input_count_sql("gas_quotes", "ticker", "trade_date", "trade_date"),
        _input_count_sql("reservoir_levels", "area", "week_date", "week_date"),
        _input_count_sql("stored_energy", "area", "week_date", "week_date"),
    ]
)

WEATHER_FORECAST_ERROR = f"""
WITH errors AS (
    SELECT site, CAST({_UTC_DATE} - CAST(timezone('UTC', issued.fetched_at) AS DATE) AS INTEGER) AS lead_days,
           {", ".join(f"issued.{name} - archive.{name} AS {name}" for name in WEATHER_MEASURES)}
    FROM (SELECT DISTINCT {READING_COLUMNS} FROM weather_forecasts) issued
    JOIN ({CLEAN_WEATHER}) archive USING (site, ts)
)
SELECT site, lead_days, measure, count(*) AS pairs, CASE WHEN abs(avg(miss)) > 1e-9 THEN avg(miss) ELSE 0 END AS bias,
       avg(abs(miss)) AS mae
FROM errors UNPIVOT (miss FOR measure IN ({", ".join(WEATHER_MEASURES)}))
GROUP BY ALL
"""

PRICE_GAPS = f"""
WITH hours AS (
    SELECT DISTINCT zone, CAST(floor(epoch(ts) / 3600) AS BIGINT) AS hour, {MARKET_DATE} AS date
    FROM prices
    WHERE isfinite(price_eur_mwh)
)
SELECT zone, to_timestamp((hour + 1) * 3600) AS gap_start, to_timestamp(lead(hour) OVER in_order * 3600) AS gap_end,
       lead(hour) OVER in_order - hour - 1 AS hours,
       CAST(greatest(lead(date) OVER in_order - date - 1, 0) AS INTEGER) AS whole_days
FROM hours
WINDOW in_order AS (PARTITION BY zone ORDER BY hour)
QUALIFY lead(hour) OVER in_order > hour + 1
"""

PRICE_REVISIONS = """
SELECT zone, ts, count(DISTINCT price_eur_mwh) AS versions, count(DISTINCT fetched_at) AS fetches,
       first(price_eur_mwh ORDER BY fetched_at, price_eur_mwh) AS first_price,
       first(price_eur_mwh ORDER BY fetched_at DESC, price_eur_mwh) AS last_price,
       max(price_eur_mwh) - min(price_eur_mwh) AS spread
FROM prices
WHERE isfinite(price_eur_mwh)
GROUP BY zone, ts
HAVING count(DISTINCT price_eur_mwh) > 1
"""

RECONCILE_EXCHANGE_PRICES = f"""
SELECT zone, delivery_date, count(*) FILTER (round(abs(price - price_eur_mwh), 9) <= 0.005) AS matched,
       count(*) FILTER (round(abs(price - price_eur_mwh), 9) > 0.005) AS differing,
       count(*) - count(price_eur_mwh) AS only_exchange, count(*) - count(price) AS only_history,
       max(abs(price - price_eur_mwh)) AS max_difference
FROM (SELECT * FROM ({OFFICIAL_PRICES}) WHERE currency = 'EUR')
FULL JOIN (SELECT *, {MARKET_DATE} AS delivery_date FROM ({DEDUP_PRICES})) USING (zone, delivery_date, ts)
GROUP BY ALL
HAVING count(price) > 0
"""

FEATURE_CORRELATIONS = f"""
SELECT zone, feature, count(*) AS days,
       CASE WHEN count(*) >= 3 AND least(max(value) - min(value), max(price_avg) - min(price_avg)) >= 1e-9
            THEN corr(value, price_avg) END AS correlation
FROM ({TRAINING_FEATURES}) UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))
GROUP BY zone, feature
"""
