"""DuckDB reference queries for the benchmark jobs, using the default configuration."""

from voltframe.plans.prices_sql import DAILY_PRICES

_FOLD_ROWS = f"""
WITH numbered AS (
    SELECT zone, date, row_number() OVER days AS place, count(*) OVER (PARTITION BY zone) - 245 AS untested,
           abs(price_min - lag(price_min) OVER days) AS miss_min, abs(price_avg - lag(price_avg) OVER days) AS miss_avg,
           abs(price_max - lag(price_max) OVER days) AS miss_max
    FROM ({DAILY_PRICES})
    WINDOW days AS (PARTITION BY zone ORDER BY date)
)
SELECT numbered.*, CAST(range AS INTEGER) AS fold, untested + 7 * (range - 1) AS train_rows,
       CASE WHEN place <= train_rows THEN 'train' ELSE 'test' END AS role
FROM numbered JOIN range(1, 36) ON place <= untested + 7 * range
WHERE untested >= 1
"""

WALK_FORWARD_FOLDS = f"SELECT zone, fold, date, role FROM ({_FOLD_ROWS})"

FOLD_MAE = f"""
SELECT zone, fold, min(date) AS first_date, max(date) AS last_date, train_rows,
       avg(miss_min) AS mae_min, avg(miss_avg) AS mae_avg, avg(miss_max) AS mae_max
FROM ({_FOLD_ROWS})
WHERE role = 'test'
GROUP BY ALL
"""

SUMMARIZE_FOLDS = f"""
SELECT zone, metric, round(avg(mae), 4) AS value, round(stddev_pop(mae), 4) AS std
FROM (SELECT *, (mae_min + mae_avg + mae_max) / 3 AS mae_overall FROM ({FOLD_MAE}))
UNPIVOT (mae FOR metric IN (mae_min, mae_avg, mae_max, mae_overall))
GROUP BY zone, metric
"""
