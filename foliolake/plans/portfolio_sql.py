"""DuckDB reference SQL for the portfolio queries."""

from foliolake.plans.shared_sql import DAILY, facts, with_sector

# Shared CTEs: ``daily`` positions, each account's observed ``days``, and position
# transitions between consecutive observed days (``steps``).
_TRANSITION_CTES = f"""
    daily AS MATERIALIZED {DAILY},
    days AS (
        SELECT *, lead(ingested_date) OVER w AS next_day, row_number() OVER w AS day_no
        FROM (SELECT DISTINCT account_id, ingested_date FROM daily)
        WINDOW w AS (PARTITION BY account_id ORDER BY ingested_date)),
    steps AS (
        SELECT * FROM (
            SELECT account_id, ticker, next_day AS ingested_date, true AS was_held,
                   current_value AS v0, current_price AS p0, quantity AS q0, total_cost AS c0,
                   unrealized_profit_loss AS profit0
            FROM daily JOIN days USING (account_id, ingested_date) WHERE next_day IS NOT NULL)
        FULL JOIN (
            SELECT account_id, ticker, ingested_date, true AS is_held, current_value AS v1,
                   current_price AS p1, quantity AS q1, total_cost AS c1
            FROM daily) USING (account_id, ticker, ingested_date)
        JOIN days USING (account_id, ingested_date))"""

_WEIGHT = """current_value
    / nullif(sum(current_value) OVER (PARTITION BY account_id, ingested_date), 0) AS weight"""


def _totals(*columns: str) -> str:
    return ", ".join(f"coalesce(sum({column}), 0) AS {column}" for column in columns)


DAILY_VALUE = f"""
    SELECT *, unrealized_profit_loss / nullif(total_cost, 0) AS unrealized_profit_loss_pct,
           current_value - lag(current_value) OVER (PARTITION BY account_id ORDER BY ingested_date)
               AS value_change
    FROM (SELECT account_id, ingested_date, count(*) AS positions,
                 sum(current_value) AS current_value, sum(total_cost) AS total_cost,
                 sum(unrealized_profit_loss) AS unrealized_profit_loss, sum(fx_impact) AS fx_impact
          FROM {DAILY} GROUP BY ALL)"""

TIME_WEIGHTED_RETURNS = f"""
    WITH {_TRANSITION_CTES}
    SELECT *, product(1 + coalesce(daily_return_pct, 0))
              OVER (PARTITION BY account_id ORDER BY ingested_date) AS growth_index
    FROM (SELECT account_id, ingested_date, count(*) FILTER (counts) AS contributors,
                 sum(v0 * ((p1 - p0) / p0)) FILTER (counts) / sum(v0) FILTER (counts)
                     AS daily_return_pct
          FROM (SELECT *, p0 > 0 AND v0 > 0 AND p1 IS NOT NULL AS counts FROM steps)
          GROUP BY ALL)"""

# Solve for the daily growth factor by bisection in log space.
MONEY_WEIGHTED_RETURNS = f"""
    WITH RECURSIVE {_TRANSITION_CTES},
    flows AS (
        SELECT account_id, max(ingested_date) OVER (PARTITION BY account_id) - ingested_date AS age,
               sum(if(day_no = 1, v1, greatest(c1 - c0, 0))) AS deposit,
               sum(if(c1 < c0, v0 * (c0 - c1) / c0, 0)) AS cash, sum(v1) AS worth
        FROM (SELECT * REPLACE (greatest(v0, 0) AS v0, greatest(v1, 0) AS v1,
                                greatest(c0, 0) AS c0, greatest(c1, 0) AS c1) FROM steps)
        GROUP BY account_id, ingested_date),
    accounts AS (
        SELECT account_id, sum(deposit) AS deposits,
               sum(worth) FILTER (age = 0) + sum(cash) AS final_wealth,
               bool_or(deposit > 0 AND age > 0) AND final_wealth > sum(deposit) FILTER (age = 0)
                   AS is_solvable
        FROM flows GROUP BY account_id),
    search(account_id, final_wealth, x, step) AS (
        SELECT account_id, final_wealth, CAST(0 AS DOUBLE), CAST(32 AS DOUBLE)
        FROM accounts WHERE is_solvable
        UNION ALL
        SELECT account_id, final_wealth,
               if(sum(deposit * exp(least(age * x, 600))) > final_wealth, x - step, x + step),
               step / 2
        FROM search JOIN flows USING (account_id) WHERE step > 1e-14
        GROUP BY account_id, final_wealth, x, step)
    SELECT account_id, deposits, final_wealth, daily_growth FROM accounts
    LEFT JOIN (SELECT account_id, exp(arg_min(x, step)) AS daily_growth FROM search GROUP BY ALL)
         USING (account_id)"""

VALUE_CHANGES = f"""
    WITH {_TRANSITION_CTES},
    valued AS (SELECT * REPLACE (coalesce(v0, 0) AS v0, coalesce(v1, 0) AS v1) FROM steps),
    parts AS (
        SELECT *, coalesce(v0 > 0 AND v1 > 0 AND p0 > 0 AND p1 > 0 AND q0 > 0 AND q1 > 0, false)
                      AS is_clean,
               v0 * (p1 / p0 - 1) AS by_price, v1 * (1 - q0 / q1) AS by_trade
        FROM valued WHERE day_no > 1)
    SELECT account_id, ingested_date, sum(v1) - sum(v0) AS value_change,
           sum(if(is_clean, by_price, 0)) AS price_effect,
           sum(if(is_clean, v1 - v0 - by_price - by_trade, 0)) AS fx_effect,
           sum(if(is_clean, by_trade, 0)) AS trade_effect,
           sum(if(was_held, 0, v1)) AS opened, sum(if(is_held, 0, -v0)) AS closed,
           sum(if(was_held AND is_held AND NOT is_clean, v1 - v0, 0)) AS unexplained
    FROM parts GROUP BY ALL"""

MONTHLY_REALIZED_GAINS = f"""
    WITH {_TRANSITION_CTES}
    SELECT account_id, CAST(date_trunc('month', ingested_date) AS DATE) AS month_start,
           count(*) AS sale_count, sum(share * c0) AS cost_sold,
           sum(greatest(share * profit0, 0)) AS gains, sum(least(share * profit0, 0)) AS losses
    FROM (SELECT *, if(is_held, 1 - q1 / q0, 1) AS share FROM steps)
    WHERE q0 > 0 AND c0 IS NOT NULL AND profit0 IS NOT NULL AND (is_held IS NULL OR q1 < q0)
    GROUP BY ALL"""

RANKED_HOLDINGS = f"""
    SELECT account_id, ticker, ingested_date, sector, quantity, current_value,
           unrealized_profit_loss, {_WEIGHT},
           CAST(row_number() OVER (PARTITION BY account_id
                ORDER BY current_value DESC NULLS LAST, ticker) AS INTEGER) AS value_rank
    FROM (SELECT * FROM {with_sector(DAILY)}
          QUALIFY ingested_date = max(ingested_date) OVER (PARTITION BY account_id))"""

SECTOR_WEIGHTS = f"""
    SELECT *, {_WEIGHT}
    FROM (SELECT account_id, ingested_date, sector, count(*) AS positions,
                 {_totals("current_value", "unrealized_profit_loss")},
                 coalesce(sum(d.current_value) FILTER (asset_type = 'etf'), 0) AS etf_value
          FROM {with_sector(DAILY)} d GROUP BY ALL)"""

ROLLUP_TOTALS = f"""
    SELECT ingested_date, depth, if(depth >= 1, d.asset_type, 'All') AS asset_type,
           if(depth >= 2, d.sector, 'All') AS sector, if(depth >= 3, d.industry, 'All') AS industry,
           count(*) AS positions, count(DISTINCT account_id) AS accounts,
           {_totals("current_value", "total_cost")}
    FROM {with_sector(DAILY)} d, (VALUES (0), (1), (2), (3)) depths(depth) GROUP BY 1, 2, 3, 4, 5"""

MONTH_END_CURRENCIES = f"""
    SELECT *, {_WEIGHT}
    FROM (SELECT account_id, ingested_date,
                 if(asset_currency = 'GBX', 'GBP', coalesce(asset_currency, 'Unknown')) AS currency,
                 count(*) AS positions,
                 {_totals("current_value", "unrealized_profit_loss", "fx_impact")}
          FROM (SELECT * FROM {DAILY} QUALIFY ingested_date = max(ingested_date)
                OVER (PARTITION BY account_id, date_trunc('month', ingested_date)))
          GROUP BY ALL)"""

CONCENTRATION = f"""
    SELECT account_id, ingested_date, count(*) AS positions,
           first(ticker ORDER BY current_value DESC, ticker) AS top_ticker,
           max(weight) AS top_weight,
           list_sum(list(weight ORDER BY weight DESC)[:5]) AS top_five_weight,
           sum(weight * weight) AS herfindahl
    FROM (SELECT *, {_WEIGHT} FROM {DAILY} WHERE current_value > 0) GROUP BY ALL"""


def _last_non_null(column: str) -> str:
    return f"arg_max({column}, ingested_date) FILTER ({column} IS NOT NULL)"


MONTHLY_FACTS = f"""
    WITH months AS (
        SELECT account_id, ticker, CAST(date_trunc('month', ingested_date) AS DATE) AS month_start,
               count(*) AS days, {_last_non_null("current_price")} AS close_price,
               {_last_non_null("d.quantity")} AS quantity, {_last_non_null("d.current_value")} AS current_value,
               {_last_non_null("d.unrealized_profit_loss")} AS unrealized_profit_loss,
               avg(d.current_value) AS average_value
        FROM {DAILY} d GROUP BY ALL)
    SELECT m.*, m.close_price / nullif(p.close_price, 0) - 1 AS monthly_return_pct
    FROM months m LEFT JOIN months p ON p.account_id = m.account_id AND p.ticker = m.ticker
     AND p.month_start = m.month_start - INTERVAL 1 MONTH"""

GAP_FILLED_HOLDINGS = f"""
    WITH {_TRANSITION_CTES},
    spine AS (
        SELECT account_id, CAST(unnest(generate_series(
            min(ingested_date), max(ingested_date), INTERVAL 1 DAY)) AS DATE) AS full_date
        FROM days GROUP BY account_id),
    sources AS (
        SELECT account_id, full_date, max(ingested_date) AS source_date
        FROM spine JOIN days USING (account_id) WHERE ingested_date <= full_date GROUP BY ALL),
    held AS (
        SELECT s.*, ticker FROM sources s
        JOIN daily d ON d.account_id = s.account_id AND d.ingested_date = source_date)
    SELECT account_id, ticker, full_date, source_date, source_date != full_date AS is_filled,
           {_last_non_null("d.quantity")} AS quantity, {_last_non_null("current_price")} AS close_price,
           {_last_non_null("d.current_value")} AS current_value
    FROM held JOIN daily d USING (account_id, ticker) WHERE ingested_date <= full_date
    GROUP BY ALL"""

HOLDING_PERIODS = f"""
    WITH {_TRANSITION_CTES}
    SELECT account_id, ticker, min(ingested_date) AS start_date, max(ingested_date) AS end_date,
           count(*) AS observed_days, bool_or(next_day IS NULL) AS is_open,
           arg_min(current_price, ingested_date) FILTER (current_price IS NOT NULL) AS first_close,
           {_last_non_null("current_price")} AS last_close, {_last_non_null("unrealized_profit_loss")} AS last_profit
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY account_id, ticker ORDER BY day_no)
                 AS spell
          FROM daily JOIN days USING (account_id, ingested_date))
    GROUP BY account_id, ticker, spell"""

MAX_DRAWDOWNS = f"""
    WITH closes AS (
        SELECT account_id, ticker, ingested_date, current_price AS price,
               max(current_price) OVER (PARTITION BY account_id, ticker ORDER BY ingested_date)
                   AS peak
        FROM {DAILY} WHERE current_price >= 0),
    troughs AS (
        SELECT account_id, ticker, ingested_date AS trough, peak AS top,
               if(peak = 0, 0, 1 - price / peak) AS depth
        FROM closes QUALIFY row_number() OVER (
            PARTITION BY account_id, ticker ORDER BY depth DESC, ingested_date) = 1)
    SELECT account_id, ticker, depth AS max_drawdown,
           min(ingested_date) FILTER (depth > 0 AND price = top) AS peak_date,
           min(trough) FILTER (depth > 0) AS trough_date,
           min(ingested_date) FILTER (depth > 0 AND ingested_date > trough AND price >= top)
               AS recovery_date
    FROM closes JOIN troughs USING (account_id, ticker) GROUP BY ALL"""

RETURNS_BY_WEEKDAY = f"""
    SELECT sector, CAST(isodow(ingested_date) - 1 AS INTEGER) AS day_of_week,
           dayname(ingested_date) AS day_name, count(*) AS observations,
           avg(daily_return_pct) AS mean_return, stddev_samp(daily_return_pct) AS stddev_return,
           avg(if(daily_return_pct > 0, 1, 0)) AS up_share
    FROM {with_sector(facts())} WHERE daily_return_pct IS NOT NULL GROUP BY ALL"""

INFERRED_TRADES = """
    WITH times AS (
        SELECT account_id, ingested_timestamp AS seen_at,
               lag(ingested_timestamp) OVER (PARTITION BY account_id ORDER BY ingested_timestamp)
                   AS previous_at
        FROM position_snapshots WHERE ingested_timestamp IS NOT NULL
        GROUP BY account_id, ingested_timestamp
        HAVING count(ticker) = count(*) AND count(quantity) = count(*)
        QUALIFY previous_at IS NOT NULL),
    held AS (
        SELECT account_id, ticker, ingested_timestamp, max(quantity) AS shares,
               max(current_price) AS quote
        FROM position_snapshots GROUP BY ALL),
    earlier AS (
        SELECT h.*, seen_at FROM held h
        JOIN times t ON t.account_id = h.account_id AND ingested_timestamp = previous_at),
    later AS (
        SELECT h.*, seen_at FROM held h
        JOIN times t ON t.account_id = h.account_id AND ingested_timestamp = seen_at)
    SELECT account_id, ticker, seen_at,
           CASE WHEN quantity_before = 0 THEN 'open' WHEN quantity_after = 0 THEN 'close'
                WHEN quantity_after > quantity_before THEN 'increase' ELSE 'reduce' END AS kind,
           quantity_before, quantity_after, price
    FROM (SELECT account_id, ticker, seen_at, coalesce(earlier.shares, 0) AS quantity_before,
                 coalesce(later.shares, 0) AS quantity_after,
                 coalesce(later.quote, earlier.quote) AS price
          FROM earlier FULL JOIN later USING (account_id, ticker, seen_at))
    WHERE quantity_before != quantity_after"""

# All input values, for validating the approximate quantiles.
PROFIT_RATIOS = f"""
    SELECT ingested_date, sector, list(unrealized_profit_loss / total_cost) AS exact
    FROM {with_sector(DAILY)} WHERE unrealized_profit_loss IS NOT NULL AND total_cost != 0
    GROUP BY ALL ORDER BY ALL"""
