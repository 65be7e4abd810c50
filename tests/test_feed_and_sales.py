"""Feed messages, schema checks, bar gaps and the product funnel on small rows made up for the tests."""

import datetime as dt
import json

from tidemark.plans import feed, market, sales, schemas
from tidemark.sources.tables import BARS, FEED_MESSAGES, RETAIL_MESSAGES

AT = dt.datetime(2024, 12, 2, 3, 0)


def feed_rows(spark, *payloads):
    texts = [p if isinstance(p, str) or p is None else json.dumps(p) for p in payloads]
    return spark.createDataFrame([(i, "tick.G1", AT, t) for i, t in enumerate(texts)], FEED_MESSAGES)


def retail_rows(spark, *bodies):
    """Rows of (topic, schema id, body)."""
    return spark.createDataFrame(
        [(topic, 0, i, AT, None, bytearray(b"\0" + number.to_bytes(4, "big") + json.dumps(body).encode()))
         for i, (topic, number, body) in enumerate(bodies)], RETAIL_MESSAGES)


def test_trades_read_both_names_and_all_time_forms(spark):
    base = {"T": "t", "TradeId": 7, "Symbol": " abc", "MatchPrice": "12.5", "MatchQtty": 100, "Side": 1}
    rows = feed.trades(feed_rows(
        spark, {**base, "TransactTime": {"seconds": 1733108400, "nanos": 1600000}},
        {**base, "MatchPrice": 0, "match_price": 13, "TransactTime": "1733108400.25", "Side": 2},
        {**base, "MatchPrice": "n/a", "TransactTime": 1733108400123, "Side": 0},
        {**base, "TransactTime": {"Seconds": 5}, "TradeId": None}, {**base, "T": "q", "TransactTime": 5},
        json.dumps({**base, "TransactTime": 5}) + " {}", '{"T": "t", ', None)).collect()
    got = {r.message_id: (r.trade_id, r.symbol, r.trade_time, r.price, r.quantity, r.side, r.sound) for r in rows}
    assert got == {0: (7, " abc", 1733108400002, 12.5, 100, "B", True), 1: (7, " abc", 1733108400250, 13.0, 100, "S", True),
                   2: (7, " abc", 1733108400123, 0.0, 100, None, True), 3: (None, " abc", 5000, 12.5, 100, "B", False)}


def test_latest_expected_price_by_time_not_by_arrival(spark):
    base = {"T": "e", "Symbol": " abc", "MarketId": "M", "close_price": 9, "ClosePrice": 8, "ExpectedTradePrice": "10.5"}
    history = feed.expected_prices(feed_rows(
        spark, {**base, "TransactTime": 1733108402, "BoardId": "G1", "expected_trade_quantity": 300},
        {**base, "TransactTime": 1733108401, "BoardId": "G4"}, {**base, "TransactTime": 1733108402, "BoardId": "G4", "close_price": 0},
        {**base, "Symbol": None, "TransactTime": 1733108409}, base, {**base, "T": "t", "TransactTime": 1733108409}))
    assert history.filter("sound").count() == 3 and history.count() == 5
    (r,) = feed.latest_expected_prices(history.filter("sound")).collect()
    assert tuple(r)[:6] == ("ABC", "M", "G4", 8.0, 10.5, 0) and r.expected_at == dt.datetime(2024, 12, 2, 3, 0, 2)


def test_quotes_keep_levels_in_order_and_reject_rows_without_symbol(spark, tmp_path):
    rows = feed.quotes(feed_rows(
        spark, {"T": "q", "Symbol": "A", "MarketId": "M", "market_id": "", "Bid": [{"Price": 2, "qtty": 5}, {"price": None, "Qtty": "6"}],
                "total_bid_qtty": 0, "TotalBidQtty": 11}, {"T": "q", "Symbol": ""}))
    sound = feed.store(rows, ["symbol", "bid", "offer"], str(tmp_path / "quotes"))
    (r,) = sound.collect()
    assert (r.symbol, r.market_id, [tuple(x) for x in r.bid], r.offer) == ("A", "M", [(2.0, 5), (None, 6)], [])
    assert (r.total_bid_qty, r.total_offer_qty) == (11, None)
    (stored,) = spark.read.parquet(str(tmp_path / "quotes")).collect()
    assert json.loads(stored.bid) == [{"price": 2.0, "quantity": 5}, {"price": None, "quantity": 6}]


def test_index_day_takes_last_running_total(spark):
    def sent(at, value, volume, prior=100):
        return {"T": "mi", "IndexName": "X", "TransactTime": at, "ValueIndexes": value, "PriorValueIndexes": prior,
                "TotalVolumeTraded": volume, "fluctuation_up_issue_count": 3}

    t = 1733108400
    (r,) = feed.index_daily(feed_rows(spark, sent(t + 9, 102, 70), sent(t, 101, 10), sent(t + 5, 99, 40), sent(t + 9, 102, 70),
                                      sent(t + 20, 0, 99))).collect()
    assert (r.open, r.high, r.low, r.close, r.change, r.change_pct, r.volume, r.advancers, r.decliners) == (
        101, 102, 99, 102, 2, 2, 70, 3, None)


def test_daily_bar_gaps_count_trading_days_only(spark):
    days = {"A": [2, 3, 6, 9, 10], "B": [2, 9], "C": [3, 6]}  # the 4th, 5th, 7th and 8th are no trading days
    rows = [(s, int(dt.datetime(2024, 12, d, 2, tzinfo=dt.timezone.utc).timestamp() * 1000), 1.0, 1.0, 1.0, 1.0, 1, "1D", "feed_a", AT)
            for s, held in days.items() for d in held]
    got = {tuple(r) for r in market.daily_bar_gaps(spark.createDataFrame(rows, BARS)).collect()}

    def day(n):
        return dt.date(2024, 12, n)

    assert got == {("B", day(3), day(6), 2, day(2), False), ("B", day(10), day(10), 1, day(9), True),
                   ("C", day(9), day(10), 2, day(6), True)}


def test_conversion_counts_orders_after_the_first_cart(spark):
    def did(user, what, minute):
        return ("customer-interactions.v1", 105, {"interaction_id": f"{user}{minute}", "user_id": user, "product_id": "p",
                                                  "interaction_type": what, "ts": f"2024-12-02T03:{minute:02}:00Z"})

    def bought(user, minute):
        return ("orders.v1", 101, {"order_id": f"o{user}", "user_id": user, "product_id": "p", "ts": f"2024-12-02T03:{minute:02}:00Z"})

    (r,) = sales.product_conversion(retail_rows(
        spark, did("u", "PAGE_VIEW", 1), did("u", "CART_ADD", 2), did("u", "CART_ADD", 9), bought("u", 5),
        did("v", "CART_ADD", 7), bought("v", 6), did("w", "PAGE_VIEW", 1), bought("x", 3))).collect()
    assert tuple(r) == ("p", 2, 2, 3, 1, 1, 0.5)


def test_schema_check_names_every_broken_field(spark):
    declared = spark.createDataFrame(
        [(1, "t", "id", "string", True), (1, "t", "n", "long", True), (1, "t", "x", "double", False), (1, "t", "a", "record", False),
         (1, "t", "a.b", "long", True)], "schema_id long, topic string, field string, type string, required boolean")
    rows = retail_rows(spark, ("t", 1, {"id": "k", "n": 1, "x": 2.5, "a": {"b": 1}}), ("t", 1, {"id": "k", "n": 1.0, "x": None, "a": None}),
                       ("t", 1, {"n": 1e30, "x": "2", "a": {"b": None, "c": 1}, "z": {"q": 1}}), ("t", 2, {}), ("t", 1, {"id": "k", "n": 1, "a": 3}))
    got = {(r.offset, r.field, r.problem) for r in schemas.payload_schema_check(rows, declared).collect()}
    assert got == {(1, "n", "wrong_type"), (2, "id", "missing"), (2, "n", "wrong_type"), (2, "x", "wrong_type"), (2, "a.b", "missing"),
                   (2, "a.c", "undeclared"), (2, "z", "undeclared"), (3, "", "unknown_schema"), (4, "a", "wrong_type")}
