"""DuckDB SQL equivalents of the analytical queries."""

from tickledger.functions.sql import round_to_cents, parse_decimal, ratio, to_utc
from tickledger.models.sql import (
    ARRIVAL,
    GOLD_PORTFOLIO_SUMMARY,
    GOLD_PRICE_ANALYTICS,
    LAST_ARRIVAL_FIRST,
    LIFETIME_ACTIVITY,
    SILVER_ACCOUNTS,
    SILVER_MARKET_PRICES,
    SILVER_POSITIONS,
    SILVER_TRADES,
    TRADE_VALUE,
    VALID_TRADES,
)

WEIGHTED_PRICE = f"{ratio('sum(quantity::DECIMAL(20, 0) * price)', 'sum(quantity)', 4)}::DECIMAL(18, 4)"

MOST_TRADED_TICKERS = f"""
SELECT ticker, count(*) AS trade_count, sum(quantity)::BIGINT AS shares_traded,
    sum({TRADE_VALUE}) AS traded_value, count(DISTINCT account_id) AS account_count,
    {WEIGHTED_PRICE} AS weighted_price, rank() OVER (ORDER BY count(*) DESC) AS trade_rank
FROM ({VALID_TRADES}) GROUP BY ticker
"""

ACCOUNT_TRADING_VOLUME = f"""
SELECT account_id, coalesce(COLUMNS('^lifetime_'), 0), first_ever_trade, last_ever_trade,
    top_ticker, rank() OVER (ORDER BY lifetime_trades DESC NULLS LAST) AS activity_rank
FROM ({SILVER_ACCOUNTS}) LEFT JOIN ({LIFETIME_ACTIVITY}) USING (account_id)
"""

TRADING_ACTIVITY_BY_DAY = f"""
WITH trades AS (
    SELECT *, traded_at::DATE AS trade_date, {TRADE_VALUE} AS amount,
        min(traded_at::DATE) OVER (PARTITION BY account_id) AS first_date
    FROM ({VALID_TRADES}))
SELECT trade_date, count(*) AS trade_count, sum(if(trade_type = 'BUY', amount, 0)) AS bought_value,
    sum(if(trade_type = 'SELL', amount, 0)) AS sold_value,
    count(DISTINCT account_id) AS active_accounts,
    count(DISTINCT account_id) FILTER (trade_date = first_date) AS new_accounts,
    (SELECT count(DISTINCT week.account_id) FROM trades AS week
        WHERE day.trade_date - week.trade_date BETWEEN 0 AND 6) AS active_accounts_7d
FROM trades AS day GROUP BY trade_date
"""

RUNNING_SPEND = f"""
SELECT trade_id, account_id, traded_at,
    if(trade_type = 'BUY', coalesce({TRADE_VALUE}, 0), 0) AS spend,
    sum(spend) OVER (PARTITION BY account_id ORDER BY traded_at, trade_id) AS running_spend
FROM ({SILVER_TRADES}) WHERE account_id IS NOT NULL AND traded_at IS NOT NULL
"""

TRADE_SLIPPAGE = f"""
SELECT trade_id, t.ticker, trade_type, price, quote_price, quote_at,
    (if(trade_type = 'BUY', 1, -1) * (price - quote_price))::DECIMAL(38, 4) AS slippage,
    {round_to_cents("quantity", "slippage")} AS slippage_cost
FROM ({VALID_TRADES}) t ASOF LEFT JOIN (
    SELECT ticker, fetched_at AS quote_at,
        last(close_price ORDER BY _ingested_at, close_price) AS quote_price
    FROM ({SILVER_MARKET_PRICES}) GROUP BY ALL
) q ON t.ticker = q.ticker AND traded_at >= quote_at
"""

_SNAPSHOT_ORDER = "ORDER BY fetched_at, _ingested_at, close_price"

DAILY_TRUE_OHLCV = f"""
SELECT * EXCLUDE (earlier),
    if(true_close > 0 AND earlier > 0, (true_close - earlier)::DOUBLE / earlier, NULL)
        AS daily_return
FROM (
    SELECT ticker, fetched_at::DATE AS price_date,
        any_value(open_price ORDER BY fetched_at, _ingested_at, open_price) AS true_open,
        max(high_price) AS day_high, min(low_price) AS day_low,
        last(close_price {_SNAPSHOT_ORDER}) AS true_close, sum(volume)::BIGINT AS day_volume,
        count(*) AS snapshot_count,
        lag(true_close) OVER (PARTITION BY ticker ORDER BY price_date) AS earlier
    FROM ({SILVER_MARKET_PRICES}) GROUP BY ticker, price_date)
"""

DAILY_RETURNS = f"""
SELECT ticker, price_date, daily_return FROM ({DAILY_TRUE_OHLCV}) WHERE daily_return IS NOT NULL
"""

WATCHED_RETURNS = f"SELECT * FROM ({DAILY_RETURNS}) SEMI JOIN watchlist USING (ticker)"

SNAPSHOT_MOVING_AVERAGE = f"""
SELECT *, avg(close_price) OVER recent::DOUBLE AS moving_avg, count(*) OVER recent AS rows_averaged
FROM (
    SELECT ticker, row_number() OVER (PARTITION BY ticker {_SNAPSHOT_ORDER}) AS snapshot_no,
        fetched_at, close_price
    FROM ({SILVER_MARKET_PRICES}))
WINDOW recent AS (PARTITION BY ticker ORDER BY snapshot_no ROWS 6 PRECEDING)
"""

TICKER_DRAWDOWN = f"""
WITH closes AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker {_SNAPSHOT_ORDER}) AS peak,
        ((peak - close_price) * 10000)::BIGINT / (peak * 10000)::BIGINT AS fall
    FROM ({SILVER_MARKET_PRICES}) WHERE close_price > 0)
SELECT ticker, fall AS max_drawdown, peak AS peak_price,
    min(fetched_at) OVER (PARTITION BY ticker, peak) AS peak_at,
    close_price AS trough_price, fetched_at AS trough_at
FROM closes
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker ORDER BY fall DESC, fetched_at, _ingested_at, close_price)
"""

TICKER_VOLATILITY = f"""
SELECT *, count(*) OVER week AS returns_used, stddev_samp(daily_return) OVER week AS volatility_7,
    stddev_samp(daily_return) OVER (PARTITION BY ticker) AS volatility_overall
FROM ({DAILY_RETURNS})
WINDOW week AS (PARTITION BY ticker ORDER BY price_date ROWS 6 PRECEDING)
"""

MOMENTUM_SIGNAL_BACKTEST = f"""
SELECT ticker, vs_7day_avg, count(*) AS signal_days, count(*) FILTER (change > 0) AS up_days,
    count(*) FILTER (change < 0) AS down_days,
    avg(100 * change::DOUBLE / day_close) AS mean_move_pct,
    if(vs_7day_avg = 'ABOVE_AVG', up_days, down_days) / signal_days AS hit_rate
FROM (
    SELECT *, lead(day_close) OVER (PARTITION BY ticker ORDER BY price_date) - day_close AS change
    FROM ({GOLD_PRICE_ANALYTICS}))
WHERE change IS NOT NULL AND day_close > 0 GROUP BY ticker, vs_7day_avg
"""

PRICE_FEED_COVERAGE = f"""
WITH snapshots AS (
    SELECT ticker, fetched_at, fetched_at::DATE AS price_date,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
            PARTITION BY ticker, price_date ORDER BY fetched_at) AS gap
    FROM ({SILVER_MARKET_PRICES})),
expected AS (
    SELECT ticker, unnest((SELECT list(DISTINCT price_date) FROM snapshots)) AS price_date
    FROM watchlist)
SELECT ticker, price_date, count(fetched_at) AS snapshot_count,
    count(DISTINCT date_trunc('minute', fetched_at)) AS minutes_covered,
    nullif(max(gap), 0) / 1e6 AS longest_gap_seconds,
    max(max(fetched_at)) OVER (PARTITION BY ticker ORDER BY price_date) AS last_fetched_at
FROM expected LEFT JOIN snapshots USING (ticker, price_date) GROUP BY ticker, price_date
"""

TICKER_CORRELATION = f"""
WITH moves AS ({WATCHED_RETURNS})
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
    if(count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1,
        corr(a.daily_return, b.daily_return), NULL) AS correlation
FROM moves a JOIN moves b ON a.price_date = b.price_date AND a.ticker < b.ticker
GROUP BY ALL HAVING count(*) >= 10
"""

CORRELATED_TICKER_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS near, unnest([ticker_b, ticker_a]) AS far
    FROM ({TICKER_CORRELATION}) WHERE correlation >= 0.8),
reached(ticker, other) AS (
    SELECT ticker, ticker FROM watchlist
    UNION SELECT ticker, far FROM reached JOIN links ON other = near)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE near = ticker) AS link_count
FROM reached GROUP BY ticker
"""

TICKER_BETA = f"""
SELECT ticker, count(*) AS return_days,
    if(min(market) < max(market), regr_intercept(own, market), NULL) AS alpha,
    if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
    if(min(market) < max(market) AND min(own) < max(own), corr(own, market) ** 2, NULL) AS r_squared
FROM (
    SELECT ticker, daily_return AS own, avg(daily_return) OVER (PARTITION BY price_date) AS market
    FROM ({WATCHED_RETURNS}))
GROUP BY ticker HAVING count(*) >= 10
"""

_REWEIGHTED_COST = f"""
    sign(shares * cost + traded * paid)
    * ((2 * abs(shares * cost + traded * paid) + shares + traded) // (2 * (shares + traded)))"""


def replay_states_sql(trades_sql: str, opening_positions_sql: str) -> str:
    """Build the `steps` and `states` CTEs that replay trades on top of the opening positions.

    `states` holds the position after each step, with the opening position at step 0. Shares
    and cost are fixed-point integers scaled by 10,000.
    """
    return f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, quantity::HUGEINT * 10000 AS traded, (price::DECIMAL(28, 4) * 10000)::HUGEINT AS paid,
        row_number() OVER (PARTITION BY account_id, ticker ORDER BY traded_at, trade_id) - 1 AS step
    FROM ({trades_sql})),
states(account_id, ticker, step, shares, cost, applied, last_updated) AS (
    SELECT account_id, ticker, 0, (shares_held::DECIMAL(28, 4) * 10000)::HUGEINT,
        (avg_buy_price::DECIMAL(28, 4) * 10000)::HUGEINT, 0::BIGINT, last_updated
    FROM (SELECT DISTINCT account_id, ticker FROM steps)
    FULL JOIN ({opening_positions_sql}) USING (account_id, ticker)
    UNION ALL
    SELECT account_id, ticker, step + 1,
        CASE WHEN trade_type = 'BUY' THEN coalesce(shares, 0) + traded
            WHEN shares IS NOT NULL THEN greatest(shares - traded, 0) END,
        CASE WHEN trade_type = 'SELL' THEN cost WHEN shares IS NULL THEN paid
            ELSE {_REWEIGHTED_COST} END,
        applied + (trade_type = 'BUY' OR shares IS NOT NULL)::INT, traded_at
    FROM states JOIN steps USING (account_id, ticker, step))"""


FINAL_STATES = """
SELECT account_id, ticker, (shares::DECIMAL(33, 0) * 0.0001)::DECIMAL(38, 4) AS shares_held,
    (cost::DECIMAL(33, 0) * 0.0001)::DECIMAL(18, 4) AS avg_buy_price, last_updated,
    applied AS trades_applied
FROM states WHERE shares IS NOT NULL
QUALIFY step = max(step) OVER (PARTITION BY account_id, ticker)
"""

_STATES_FROM_EMPTY_POSITIONS = replay_states_sql(
    VALID_TRADES, f"{SILVER_POSITIONS} AND false"
)

POSITION_REPLAY = _STATES_FROM_EMPTY_POSITIONS + FINAL_STATES

REALIZED_PNL = f"""{_STATES_FROM_EMPTY_POSITIONS}
SELECT trade_id, account_id, ticker, traded_at,
    coalesce(shares // 10000, 0)::BIGINT AS shares_before,
    (cost::DECIMAL(33, 0) * 0.0001)::DECIMAL(18, 4) AS cost_before,
    least(quantity, shares_before) AS shares_sold, quantity - shares_sold AS shares_uncovered,
    coalesce({round_to_cents("shares_sold", "price - cost_before")}, 0) AS realized_pnl,
    CASE WHEN shares IS NULL THEN 'no_position' WHEN shares_uncovered > 0 THEN 'oversold'
        ELSE 'covered' END AS status
FROM steps JOIN states USING (account_id, ticker, step) WHERE trade_type = 'SELL'
"""

KEYED_POSITIONS = (
    f"{SILVER_POSITIONS} AND account_id IS NOT NULL AND ticker IS NOT NULL"
)

POSITION_RECONCILIATION = f"""
SELECT account_id, ticker, a.shares_held::DECIMAL(38, 4) AS reported_shares,
    a.avg_buy_price AS reported_cost, b.shares_held AS replayed_shares,
    b.avg_buy_price AS replayed_cost,
    coalesce(reported_shares, 0) - coalesce(replayed_shares, 0) AS share_difference,
    CASE WHEN replayed_shares IS NULL THEN 'only_reported'
        WHEN reported_shares IS NULL THEN 'only_replayed'
        WHEN share_difference <> 0 THEN 'shares_differ'
        WHEN reported_cost IS DISTINCT FROM replayed_cost THEN 'cost_differs'
        ELSE 'match' END AS status
FROM ({KEYED_POSITIONS}) a
FULL JOIN (SELECT * FROM ({POSITION_REPLAY}) WHERE shares_held > 0) b USING (account_id, ticker)
"""

DAILY_PORTFOLIO_VALUE = f"""
WITH bars AS ({DAILY_TRUE_OHLCV}),
holdings AS (
    SELECT account_id, ticker, price_date, {parse_decimal("shares_held")} AS shares,
        {parse_decimal("avg_buy_price")} AS cost
    FROM bronze_positions
    JOIN (SELECT DISTINCT price_date FROM bars) ON make_timestamp(last_updated) < price_date + 1
    WHERE position_id IS NOT NULL AND shares_held IS NOT NULL AND _cdc_op <> 'd'
    QUALIFY 1 = row_number() OVER (PARTITION BY account_id, ticker, price_date
        ORDER BY last_updated DESC, {LAST_ARRIVAL_FIRST}))
SELECT account_id, h.price_date, count(*) AS positions_held,
    sum({round_to_cents("shares", "true_close")}) AS market_value,
    sum({round_to_cents("shares", "true_close - cost")}) AS unrealized_pnl
FROM holdings h ASOF JOIN bars ON h.ticker = bars.ticker AND h.price_date >= bars.price_date
WHERE shares > 0 AND account_id IS NOT NULL GROUP BY ALL
"""

TICKER_EXPOSURE = f"""
SELECT * EXCLUDE (book), {ratio("100 * market_value", "ticker_value", 2)} AS holder_pct,
    {ratio("100 * ticker_value", "book", 2)} AS book_pct
FROM (
    SELECT ticker, row_number() OVER (held ORDER BY market_value DESC, account_id) AS holder_no,
        account_id, market_value, count(*) OVER held AS holder_count,
        sum(market_value) OVER held AS ticker_value, sum(market_value) OVER () AS book
    FROM ({GOLD_PORTFOLIO_SUMMARY}) WINDOW held AS (PARTITION BY ticker))
WHERE holder_no <= 3
"""

PORTFOLIO_VALUE_AT_RISK = f"""
WITH moves AS ({DAILY_RETURNS}),
losses AS (
    SELECT account_id, price_date, sum(market_value) AS portfolio_value,
        0 - sum(market_value::DOUBLE * coalesce(daily_return, 0)) AS loss
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT price_date) FROM moves)) AS price_date
        FROM ({GOLD_PORTFOLIO_SUMMARY}))
    LEFT JOIN moves USING (ticker, price_date) GROUP BY ALL)
SELECT account_id, portfolio_value, count(*) AS scenario_count,
    list(loss ORDER BY loss)[(95 * count(*) + 99) // 100] AS value_at_risk_95,
    max(loss) AS worst_loss
FROM losses GROUP BY ALL
"""

ACCOUNT_VERSION_HISTORY = f"""
WITH changes AS (
    SELECT * REPLACE ({parse_decimal("balance", 2)} AS balance), _cdc_op = 'd' AS deleted
    FROM bronze_accounts WHERE account_id IS NOT NULL AND _cdc_op IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_id, _kafka_partition, _kafka_offset ORDER BY _ingested_at)),
turns AS (
    SELECT * FROM changes
    QUALIFY deleted OR (deleted, owner_name, email, balance) IS DISTINCT FROM
        lag((deleted, owner_name, email, balance))
            OVER (PARTITION BY account_id ORDER BY {ARRIVAL}))
SELECT account_id, count(*) FILTER (NOT deleted) OVER account AS version_no, owner_name, email,
    balance, {to_utc("_ingested_at")} AS valid_from, lead(valid_from) OVER account AS valid_to,
    valid_to IS NULL AS is_current
FROM turns WINDOW account AS (PARTITION BY account_id ORDER BY {ARRIVAL}) QUALIFY NOT deleted
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT account_id, nullif(translate(trim(email, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM bronze_accounts WHERE account_id IS NOT NULL),
reached(account_id, other) AS (
    SELECT account_id, account_id FROM uses
    UNION SELECT reached.account_id, far.account_id
    FROM reached JOIN uses near ON other = near.account_id JOIN uses far USING (email))
SELECT account_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY account_id
"""
