"""DuckDB reference queries for the price jobs, using the default configuration."""

MARKET_DATE = "CAST(timezone('Europe/Stockholm', ts) AS DATE)"


def finite(column: str) -> str:
    """Return a SELECT expression that replaces a column's non-finite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"


def sample_stddev_sql(column: str, window: str) -> str:
    """Return SQL for the sample standard deviation over a named window, which is null for fewer than three values."""
    return f"CASE WHEN count({column}) OVER {window} >= 3 THEN stddev_samp({column}) OVER {window} END"


DEDUP_PRICES = """
SELECT zone, ts, price_eur_mwh, fetched_at, count(*) OVER (PARTITION BY zone, ts) AS copies
FROM prices
WHERE isfinite(price_eur_mwh)
QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at, price_eur_mwh) = 1
"""

DAILY_PRICES = f"""
SELECT zone, {MARKET_DATE} AS date, min(price_eur_mwh) AS price_min, avg(price_eur_mwh) AS price_avg,
       max(price_eur_mwh) AS price_max, count(*) AS periods
FROM ({DEDUP_PRICES})
GROUP BY ALL
"""

ZONE_WINDOWS = """
WINDOW days AS (PARTITION BY zone ORDER BY date),
       this_week AS (PARTITION BY zone ORDER BY date ROWS 6 PRECEDING),
       last_week AS (PARTITION BY zone ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

LAG_COLUMNS = """
lag(price_avg, 1) OVER days AS price_se4_avg_lag1, lag(price_avg, 2) OVER days AS price_se4_avg_lag2,
lag(price_avg, 7) OVER days AS price_se4_avg_lag7, lag(price_min) OVER days AS price_se4_min_lag1,
lag(price_max) OVER days AS price_se4_max_lag1, price_se4_avg_lag1 - price_se4_avg_lag2 AS price_momentum
"""

PRICE_LAGS = f"""
SELECT zone, date, {LAG_COLUMNS}, {sample_stddev_sql("price_avg", "this_week")} AS price_volatility_7d
FROM ({DAILY_PRICES})
{ZONE_WINDOWS}
"""

ALIGN_ZONES = f"""
WITH clean AS ({DEDUP_PRICES})
SELECT zones.zone, de.ts, de.price_eur_mwh AS price_de, dk2.price_eur_mwh AS price_dk2
FROM zones
JOIN clean de ON de.zone = zones.zone_de
JOIN clean dk2 ON dk2.zone = zones.zone_dk2 AND dk2.ts = de.ts
"""

DAILY_MARKET_MEANS = f"""
SELECT zone, {MARKET_DATE} AS date, avg(price_de) AS price_de, avg(price_dk2) AS price_dk2, count(*) AS periods
FROM ({ALIGN_ZONES})
GROUP BY ALL
"""

NEIGHBOUR_PRICE_LAGS = f"""
SELECT own.zone, own.date, price_de AS price_de_lag1, price_dk2 AS price_dk2_lag1
FROM ({DAILY_PRICES}) own
LEFT JOIN ({DAILY_MARKET_MEANS}) market ON market.zone = own.zone AND market.date = own.date - 1
WHERE own.zone IN (SELECT zone FROM zones)
"""
