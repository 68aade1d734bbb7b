"""The results of the market queries, stated in DuckDB SQL."""

from foliolake.plans.shared_sql import DAILY, PRICES, QUOTES, RETURNS, with_sector

_LATEST_HOLDINGS = f"""(
    SELECT * FROM {DAILY}
    QUALIFY ingested_date = max(ingested_date) OVER (PARTITION BY account_id))"""

PRICE_BARS = f"""
    SELECT *, lag(ingested_date) OVER w AS previous_date,
           (close_price - lag(close_price) OVER w) / lag(close_price) OVER w AS daily_return_pct
    FROM (SELECT ticker, ingested_date,
                 first(current_price ORDER BY ingested_timestamp, current_price) AS open_price,
                 max(current_price) AS high_price, min(current_price) AS low_price,
                 last(current_price ORDER BY ingested_timestamp, current_price) AS close_price,
                 count(DISTINCT account_id) AS accounts
          FROM {QUOTES} GROUP BY ALL)
    WINDOW w AS (PARTITION BY ticker ORDER BY ingested_date)"""

TOP_MOVERS = f"""
    SELECT ingested_date, if(change > 0, 'gainer', 'loser') AS side,
           CAST(row_number() OVER (PARTITION BY ingested_date, change > 0
                ORDER BY round(abs(change), 10) DESC, ticker) AS INTEGER) AS mover_rank,
           ticker, sector, close_price, change AS daily_return_pct
    FROM {with_sector(RETURNS)} WHERE change != 0 QUALIFY mover_rank <= 5"""

ROLLING_PRICE_STATS = f"""
    SELECT ticker, ingested_date, close_price,
           avg(close_price) OVER (w RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d,
           avg(close_price) OVER (w RANGE INTERVAL 29 DAYS PRECEDING) AS mean_30d,
           stddev_samp(change) OVER (w RANGE INTERVAL 29 DAYS PRECEDING) AS volatility_30d,
           list_reduce(history, lambda ema, price: 0.1 * price + 0.9 * ema) AS ema
    FROM (SELECT *, list(close_price) OVER (PARTITION BY ticker ORDER BY ingested_date) AS history
          FROM {PRICES})
    WINDOW w AS (PARTITION BY ticker ORDER BY ingested_date)"""

DETECTED_SPLITS = f"""
    WITH daily AS MATERIALIZED {DAILY}
    SELECT ticker, ingested_date, count(*) AS holders, count(*) FILTER (is_affected) AS affected,
           median(ratio) FILTER (is_affected) AS split_ratio
    FROM (SELECT t.ticker, t.ingested_date, t.quantity / y.quantity AS ratio,
                 (ratio > 1.4 OR ratio < 0.7)
                     AND abs(t.total_cost - y.total_cost) < 0.01 * y.total_cost AS is_affected
          FROM daily t JOIN daily y ON y.account_id = t.account_id AND y.ticker = t.ticker
           AND y.ingested_date = t.ingested_date - 1
          WHERE t.quantity > 0 AND y.quantity > 0 AND t.total_cost > 0 AND y.total_cost > 0)
    GROUP BY ticker, ingested_date HAVING 2 * affected > holders"""

SPLIT_ADJUSTED_PRICES = f"""
    SELECT *, (adjusted_price - lag(adjusted_price) OVER w) / lag(adjusted_price) OVER w
              AS adjusted_return_pct
    FROM (SELECT p.ticker, p.ingested_date, close_price,
                 coalesce(product(split_ratio), 1) AS split_factor,
                 close_price / split_factor AS adjusted_price
          FROM {PRICES} p LEFT JOIN ({DETECTED_SPLITS}) s
            ON s.ticker = p.ticker AND s.ingested_date > p.ingested_date
          GROUP BY p.ticker, p.ingested_date, close_price)
    WINDOW w AS (PARTITION BY ticker ORDER BY ingested_date)"""

EXCHANGE_RATES = """
    SELECT ingested_date, asset_currency, account_currency, count(*) AS observations,
           median(implied) AS rate, quantile_cont(implied, 0.05) AS rate_p05,
           quantile_cont(implied, 0.95) AS rate_p95
    FROM (SELECT *, current_value / (quantity * current_price) AS implied FROM position_snapshots)
    WHERE asset_currency IS NOT NULL AND account_currency IS NOT NULL
      AND quantity > 0 AND current_price > 0 AND current_value > 0
    GROUP BY ALL"""

PAIRWISE_CORRELATIONS = f"""
    WITH moves AS MATERIALIZED {RETURNS}
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_days,
           CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
                THEN corr(a.change, b.change) END AS correlation
    FROM moves a JOIN moves b ON a.ingested_date = b.ingested_date AND a.ticker < b.ticker
    GROUP BY ALL HAVING count(*) >= 20"""

CORRELATED_GROUPS = f"""
    WITH RECURSIVE
    strong AS MATERIALIZED (SELECT * FROM ({PAIRWISE_CORRELATIONS}) WHERE correlation >= 0.8),
    edges(ticker, other) AS (
        SELECT ticker_a, ticker_b FROM strong UNION ALL SELECT ticker_b, ticker_a FROM strong),
    reach(ticker, other) AS (
        SELECT ticker, ticker FROM {RETURNS} GROUP BY ticker HAVING count(*) >= 20
        UNION
        SELECT r.ticker, e.other FROM reach r JOIN edges e ON e.ticker = r.other)
    SELECT ticker, group_ticker, count(*) OVER (PARTITION BY group_ticker) AS group_size,
           (SELECT count(*) FROM edges e WHERE e.ticker = named.ticker) AS links
    FROM (SELECT ticker, min(other) AS group_ticker FROM reach GROUP BY ALL) named"""

BETAS = f"""
    SELECT ticker, count(*) AS days,
           if(min(market) < max(market), regr_slope(change, market), NULL) AS beta,
           if(min(market) < max(market), regr_intercept(change, market), NULL) AS alpha,
           if(min(market) < max(market) AND min(change) < max(change),
              pow(corr(change, market), 2), NULL) AS r_squared
    FROM (SELECT *, median(change) OVER (PARTITION BY ingested_date) AS market FROM {RETURNS})
    GROUP BY ticker HAVING count(*) >= 10"""

HISTORICAL_VALUE_AT_RISK = f"""
    WITH moves AS MATERIALIZED {RETURNS}, holdings AS MATERIALIZED {_LATEST_HOLDINGS},
    losses AS (
        SELECT account_id, scenario, -sum(coalesce(current_value * change, 0)) AS loss
        FROM holdings h CROSS JOIN (SELECT DISTINCT ingested_date AS scenario FROM moves)
        LEFT JOIN moves m ON m.ticker = h.ticker AND m.ingested_date = scenario GROUP BY ALL),
    tails AS (
        SELECT account_id, list(loss ORDER BY loss DESC)[:(count(*) + 19) // 20] AS worst
        FROM losses GROUP BY account_id)
    SELECT account_id, portfolio_value, worst[-1] AS var_95, list_avg(worst) AS shortfall_95
    FROM (SELECT account_id, coalesce(sum(current_value), 0) AS portfolio_value
          FROM holdings GROUP BY ALL)
    LEFT JOIN tails USING (account_id)"""

CO_HELD_PAIRS = f"""
    WITH baskets AS MATERIALIZED (
        SELECT account_id, ticker, count(*) OVER (PARTITION BY ticker) AS holders
        FROM {_LATEST_HOLDINGS})
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS holders_both,
           a.holders AS holders_a, b.holders AS holders_b,
           count(*) * (SELECT count(DISTINCT account_id) FROM baskets) / (a.holders * b.holders)
               AS lift
    FROM baskets a JOIN baskets b ON a.account_id = b.account_id AND a.ticker < b.ticker
    GROUP BY a.ticker, b.ticker, a.holders, b.holders HAVING count(*) >= 2"""

# Every qualifying pair. The query may miss a few of them.
ALL_SIMILAR_ACCOUNTS = """
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY account_id) AS size
        FROM (SELECT DISTINCT account_id, ticker FROM position_snapshots WHERE ticker IS NOT NULL)
        QUALIFY size >= 5)
    SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared_tickers,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM held a JOIN held b ON a.ticker = b.ticker AND a.account_id < b.account_id
    GROUP BY a.account_id, b.account_id, a.size, b.size HAVING similarity >= 0.5"""
