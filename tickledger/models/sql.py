"""DuckDB SQL definitions of the silver and gold models over the bronze tables."""

from tickledger.functions.sql import (
    round_to_cents,
    parse_decimal,
    parse_timestamp,
    ratio,
    to_utc,
)

ARRIVAL = "_ingested_at, _kafka_partition, _kafka_offset"
LAST_ARRIVAL_FIRST = "_ingested_at DESC, _kafka_partition DESC, _kafka_offset DESC"
TRADE_VALUE = round_to_cents("quantity", "price")

SILVER_TRADES = f"""
SELECT trade_id, account_id, ticker, trade_type, quantity, {parse_decimal("price")} AS price,
    make_timestamp(traded_at) AS traded_at, {to_utc("_ingested_at")} AS _ingested_at, _cdc_op
FROM bronze_trades
WHERE trade_id IS NOT NULL AND _cdc_op NOT IN ('r', 'd')
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {ARRIVAL}) = 1
"""

VALID_TRADE = """account_id IS NOT NULL AND ticker IS NOT NULL AND price IS NOT NULL
    AND traded_at IS NOT NULL AND quantity > 0 AND trade_type IN ('BUY', 'SELL')"""

VALID_TRADES = f"SELECT * FROM ({SILVER_TRADES}) WHERE {VALID_TRADE}"

SILVER_POSITIONS = f"""
SELECT * FROM (
    SELECT position_id, account_id, ticker, {parse_decimal("shares_held")} AS shares_held,
        {parse_decimal("avg_buy_price")} AS avg_buy_price,
        make_timestamp(last_updated) AS last_updated, {to_utc("_ingested_at")} AS _ingested_at
    FROM bronze_positions
    WHERE position_id IS NOT NULL AND shares_held IS NOT NULL AND _cdc_op <> 'd'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_id, ticker ORDER BY last_updated DESC NULLS LAST, {LAST_ARRIVAL_FIRST})
) WHERE shares_held > 0
"""

SILVER_ACCOUNTS = f"""
SELECT account_id, owner_name, email, {parse_decimal("balance", 2)} AS balance,
    make_timestamp(created_at) AS created_at
FROM bronze_accounts
WHERE account_id IS NOT NULL AND _cdc_op <> 'd'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {LAST_ARRIVAL_FIRST}) = 1
"""

SILVER_MARKET_PRICES = f"""
SELECT * FROM (
    SELECT ticker, {parse_decimal("open_price")} AS open_price,
        {parse_decimal("high_price")} AS high_price, {parse_decimal("low_price")} AS low_price,
        {parse_decimal("close_price")} AS close_price, volume,
        {parse_timestamp("fetched_at")} AS fetched_at, {to_utc("_ingested_at")} AS _ingested_at
    FROM bronze_market_prices
) WHERE ticker IS NOT NULL AND close_price IS NOT NULL AND fetched_at IS NOT NULL
"""

LATEST_PRICES = f"""
SELECT ticker, closes[1] AS current_price, price_as_of,
    list_sum(closes[:7])::DOUBLE / len(closes[:7]) AS price_7day_avg
FROM (
    SELECT ticker, max(fetched_at) AS price_as_of,
        list(close_price ORDER BY fetched_at DESC, _ingested_at DESC, close_price DESC) AS closes
    FROM ({SILVER_MARKET_PRICES}) GROUP BY ticker)
"""


def _mean_price_sql(side: str) -> str:
    mean = ratio(f"sum(price) FILTER ({side})", f"count(price) FILTER ({side})", 4)
    return f"{mean}::DECIMAL(18, 4)"


GOLD_TRADING_ACTIVITY = f"""
SELECT account_id, owner_name, ticker, count(*) AS total_trades,
    count(*) FILTER (buys) AS total_buys, count(*) FILTER (sells) AS total_sells,
    sum(if(buys, quantity, 0))::BIGINT AS total_shares_bought,
    sum(if(sells, quantity, 0))::BIGINT AS total_shares_sold,
    {_mean_price_sql("buys")} AS avg_buy_price, {_mean_price_sql("sells")} AS avg_sell_price,
    sum(if(buys, amount, 0)) AS total_spent, sum(if(sells, amount, 0)) AS total_received,
    min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at,
    rank() OVER (ORDER BY count(*) DESC) AS activity_rank,
    {ratio("100 * count(*)", "account_trades", 1)}::DOUBLE AS pct_of_account_trades
FROM (
    SELECT *, trade_type = 'BUY' AS buys, trade_type = 'SELL' AS sells, {TRADE_VALUE} AS amount,
        count(*) OVER (PARTITION BY account_id) AS account_trades
    FROM ({SILVER_TRADES}) JOIN ({SILVER_ACCOUNTS}) USING (account_id))
GROUP BY account_id, owner_name, account_trades, ticker
"""

_GAIN = "(current_price - avg_buy_price)"

GOLD_PORTFOLIO_SUMMARY = f"""
SELECT account_id, owner_name, email, ticker, shares_held, avg_buy_price, current_price,
    price_as_of, price_7day_avg,
    {round_to_cents("shares_held", "avg_buy_price")} AS total_invested,
    {round_to_cents("shares_held", "current_price")} AS market_value,
    {round_to_cents("shares_held", _GAIN)} AS unrealized_pnl,
    {ratio(f"100 * {_GAIN}", "avg_buy_price", 2)} AS pnl_pct,
    ['LOSS', 'BREAKEVEN', 'PROFIT'][coalesce(sign({_GAIN}), 0) + 2] AS position_status
FROM ({SILVER_POSITIONS})
JOIN ({SILVER_ACCOUNTS}) USING (account_id) JOIN ({LATEST_PRICES}) USING (ticker)
"""

DAILY_BARS = f"""
SELECT ticker, fetched_at::DATE AS price_date, min(open_price) AS day_open,
    max(high_price) AS day_high, min(low_price) AS day_low, max(close_price) AS day_close,
    sum(volume)::BIGINT AS day_volume, count(*) AS snapshot_count,
    count(*) FILTER (_ingested_at::DATE > fetched_at::DATE) AS late_count
FROM ({SILVER_MARKET_PRICES}) GROUP BY ALL
"""

_CLOSES = "sum(day_close) OVER week"
_DAYS = "count(*) OVER week"

GOLD_PRICE_ANALYTICS = f"""
SELECT * EXCLUDE (late_count), (day_high - day_low)::DECIMAL(38, 4) AS daily_range,
    {ratio("100 * (day_close - day_open)", "day_open", 2)} AS daily_return_pct,
    {ratio(_CLOSES, _DAYS, 4)}::DECIMAL(18, 4) AS close_7day_avg,
    {ratio("sum(day_volume) OVER week", "count(day_volume) OVER week", 0)}::DOUBLE
        AS volume_7day_avg,
    if(day_close * {_DAYS} > {_CLOSES}, 'ABOVE_AVG', 'BELOW_AVG') AS vs_7day_avg,
    rank() OVER (PARTITION BY price_date ORDER BY day_volume DESC NULLS LAST) AS volume_rank_today,
    lag(day_close) OVER week AS prev_day_close,
    (day_close - prev_day_close)::DECIMAL(38, 4) AS day_over_day_change
FROM ({DAILY_BARS})
WINDOW week AS (PARTITION BY ticker ORDER BY price_date ROWS 6 PRECEDING)
"""

LIFETIME_ACTIVITY = f"""
SELECT account_id, sum(total_trades)::BIGINT AS lifetime_trades, sum(total_spent) AS lifetime_spent,
    sum(total_received) AS lifetime_received, min(first_trade_at) AS first_ever_trade,
    max(last_trade_at) AS last_ever_trade,
    first(ticker ORDER BY total_trades DESC, ticker) FILTER (ticker IS NOT NULL) AS top_ticker
FROM ({GOLD_TRADING_ACTIVITY}) GROUP BY account_id
"""

GOLD_ACCOUNT_PERFORMANCE = f"""
SELECT * EXCLUDE (top_ticker),
    ['SIGNIFICANT LOSS', 'SLIGHT LOSS', 'SLIGHT GAIN', 'STRONG GAIN'][
        1 + len([low FOR low IN [-5, 0, 5] IF portfolio_return_pct >= low])] AS performance_label,
    rank() OVER (ORDER BY portfolio_return_pct DESC NULLS LAST) AS performance_rank
FROM (
    SELECT account_id, owner_name, email, count(*) AS stocks_held,
        sum(total_invested) AS total_invested, sum(market_value) AS total_market_value,
        sum(unrealized_pnl) AS total_unrealized_pnl,
        {ratio("100 * sum(unrealized_pnl)", "sum(total_invested)", 2)} AS portfolio_return_pct,
        max(pnl_pct) AS best_position_pnl_pct, min(pnl_pct) AS worst_position_pnl_pct,
        count(*) FILTER ({_GAIN} > 0) AS profitable_positions,
        count(*) FILTER ({_GAIN} < 0) AS losing_positions
    FROM ({GOLD_PORTFOLIO_SUMMARY}) GROUP BY ALL
) LEFT JOIN ({LIFETIME_ACTIVITY}) USING (account_id)
"""

POSITIONS_DELETE_AWARE = f"""
WITH bronze_positions AS (
    SELECT * FROM bronze_positions
    QUALIFY count(*) FILTER (_cdc_op = 'd') OVER (PARTITION BY position_id) = 0)
{SILVER_POSITIONS}
"""

_BY_THEN = "WHERE _ingested_at <= TIMESTAMPTZ '2025-03-07 00:00:00+00'"

PORTFOLIO_TIME_TRAVEL = f"""
WITH bronze_positions AS (SELECT * FROM bronze_positions {_BY_THEN}),
    bronze_accounts AS (SELECT * FROM bronze_accounts {_BY_THEN}),
    bronze_market_prices AS (SELECT * FROM bronze_market_prices {_BY_THEN})
{GOLD_PORTFOLIO_SUMMARY}
"""
