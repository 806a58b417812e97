"""The four pipelines on small hand-made scenarios,
plus the edge cases each decision rests on.  All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.codecs import be_bytes_to_long, long_to_be_bytes
from keyedflow.operators.decode import decode_customers, decode_orders, decode_products, decode_ticks
from keyedflow.functions.tokens import tokenize
from keyedflow.plans import orders, regions, stock, words
from keyedflow.sources import kept
from tests.conftest import at, be, envelope, in_order


def totals_of(spark, pairs):
    raw = envelope(spark, in_order(pairs))
    return {r.key: r.total for r in stock.totals(stock.usable_ticks(raw)).collect()}


def tick(symbol, price):
    return '{"symbol":"%s","price":%s}' % (symbol, price)


def test_stock_totals_scenario(spark):
    pairs = [("OAK", tick("OAK", "7.25")), ("ELM", tick("ELM", "0.40")), ("ELM", tick("ELM", "3")),
             ("OAK", tick("OAK", "1.5")), ("FIR", tick("FIR", "12.125"))]
    assert totals_of(spark, pairs) == {"OAK": Decimal("8.750"), "ELM": Decimal("3.400"), "FIR": Decimal("12.125")}
    raw = envelope(spark, in_order(pairs))
    running = stock.running_totals(stock.usable_ticks(raw)).orderBy("offset").collect()
    assert [(r.key, r.total) for r in running] == [
        ("OAK", Decimal("7.250")), ("ELM", Decimal("0.400")), ("ELM", Decimal("3.400")),
        ("OAK", Decimal("8.750")), ("FIR", Decimal("12.125")),
    ]


# Made up: payloads whose fields have the wrong JSON type, or with text behind them.
@pytest.mark.parametrize("payload", [
    '{"symbol":"A","price":"1,000"}', '{"symbol":"A","price":"1e3"}', '{"symbol":"A","price":1}{}',
    '{"symbol":"A","price":1},{}', '{"symbol":7,"price":1}', '{"symbol":{"a":"b"},"price":1}', '{"symbol":"A","price":true}',
])
def test_wrongly_typed_ticks_are_rejected(spark, payload):
    raw = envelope(spark, in_order([("A", payload), ("A", tick("A", "2"))]))
    assert [r.reason for r in stock.tick_rejects(raw).collect()] == ["malformed"]
    assert totals_of(spark, [("A", payload), ("A", tick("A", "2"))]) == {"A": Decimal("2.000")}


def test_wrongly_typed_orders_and_changelogs_are_rejected(spark):
    def statuses(decode, *payloads):
        return [r.status for r in decode(envelope(spark, in_order([(be(1), p) for p in payloads]))).orderBy("offset").collect()]

    assert statuses(decode_orders, '{"orderTotal":"12.50"}', '{"orderTotal":12.5}') == ["malformed", "ok"]
    assert statuses(decode_customers, '{"customerId":1,"customerName":123}', '{"customerName":null}') == ["malformed", "ok"]
    assert statuses(decode_products, '{"productPrice":"9.5"}', '{"productName":true}', '{"productPrice":9}') == ["malformed", "malformed", "ok"]
    # Blanks may stand before an object, anything else may not.
    assert statuses(decode_products, '\t\r\n {"productPrice":9} ', 'x{"productPrice":9}', '[{"productPrice":9}]', "") == ["ok"] + 3 * ["malformed"]


def test_report_takes_decimals_from_the_price_itself(spark):
    raw = envelope(spark, in_order([("A", '{"was":{"price":1.2345},"price":3.5}')]))
    assert [r.line for r in stock.report_lines(stock.usable_ticks(raw, with_decimals=True)).collect()] == ["A : 3.50"]


def test_slices_merged_after_a_full_write_are_kept(spark, tmp_path):
    def ticks(*rows):
        return spark.createDataFrame([(k, Decimal(v)) for k, v in rows], "key string, price decimal(18,3)")

    root = str(tmp_path / "totals")
    kept.commit(stock.totals(ticks(("A", "1"))), root, kept.FIRST, kind=kept.SNAPSHOT, tag="full")
    assert dict(stock.merge_slice(spark, root, ticks(("A", "5"), ("B", "7")), "next").collect()) == {"A": 6, "B": 7}
    assert dict(stock.merge_slice(spark, root, ticks(("A", "5"), ("B", "7")), "next").collect()) == {"A": 6, "B": 7}
    assert kept.compact(spark, root, stock.TOTALS_SCHEMA, ["key"], 3)
    with pytest.raises(ValueError, match="snapshot"):
        kept.commit(stock.totals(ticks(("A", "1"))), root, 2)


def test_tokens_of_a_line_with_very_many_blanks(spark):
    df = spark.createDataFrame([("a" + " " * 1_000_000 + "B  ",), (" a b",), ("...",), ("",), ("a b.",)], "t string")
    assert [r[0] for r in df.select(tokenize(F.col("t"))).collect()] == [["a", "b"], ["", "a", "b"], [], [""], ["a", "b"]]


def test_key_decides_not_symbol(spark):
    assert totals_of(spark, [("A", tick("B", "1"))]) == {"A": Decimal("1.000")}


def test_three_decimals_are_exact_and_reported(spark):
    pairs = [("A", tick("A", "1.005")), ("A", tick("A", "1.005")), ("B", tick("B", "10")), ("B", tick("B", "5.99"))]
    assert totals_of(spark, pairs)["A"] == Decimal("2.010")
    raw = envelope(spark, in_order(pairs))
    req = spark.createDataFrame([("X",), ("A",)], "key string")
    lines = {r.line for r in stock.report_lines(stock.usable_ticks(raw, with_decimals=True), req).collect()}
    assert lines == {"A : 2.010", "B : 15.99", "X : null"}


def test_tick_nulls_and_rejects(spark):
    rows = in_order([(None, tick("A", "1")), ("A", None), ("A", "null"), ("A", '{"symbol":"A","price":null}'),
                     ("A", '{"symbol":"A"}'), ("A", '{"symbol":"A","price":"n/a"}'), ("A", "{bad"), ("A", ""),
                     ("A", '{"symbol":"A","price":"2.5","extra":[1]}'), ("A", '{"price": 1, "symbol": "A"}{')])
    raw = envelope(spark, rows)
    assert totals_of(spark, [(k, v) for k, v, *_ in rows]) == {"A": Decimal("2.500")}
    rejects = {r.offset: r.reason for r in stock.tick_rejects(raw).collect()}
    assert rejects == {3: "missing_price", 4: "missing_price", 5: "malformed", 6: "malformed", 7: "malformed", 9: "malformed"}


def test_lookup_absent_key(spark):
    totals = spark.createDataFrame([("A", Decimal("1.000"))], "key string, total decimal(28,3)")
    keys = spark.createDataFrame([("X",), ("A",), ("X",)], "key string")
    assert sorted(stock.lookup(totals, keys).collect()) == [("A", Decimal("1.000")), ("X", None)]


def test_word_count_scenario(spark):
    raw = envelope(spark, [(None, "Pebble, river; PEBBLE", dt.datetime(2025, 6, 3, 8, 0, 12), 0, 0)])
    rows = words.windowed_counts(raw).orderBy("word").collect()
    start, end = dt.datetime(2025, 6, 3, 8, 0, 10), dt.datetime(2025, 6, 3, 8, 0, 15)
    assert [(r.word, r["count"], r.start, r.end) for r in rows] == [("pebble", 2, start, end), ("river", 1, start, end)]


def test_window_bounds(spark):
    raw = envelope(spark, [(None, "w", at(0), 0, 0), (None, "w", at(4.999), 0, 1), (None, "w", at(5), 0, 2)])
    got = sorted((r.start, r["count"]) for r in words.windowed_counts(raw).collect())
    assert got == [(at(0), 2), (at(5), 1)]


def test_late_records_dropped_after_grace(spark):
    secs = [1000, 87399, 1001, 87400, 1002, 1005]
    raw = envelope(spark, [(None, "w", at(s), 0, i) for i, s in enumerate(secs)])
    late = words.late_records(raw).collect()
    assert [r.offset for r in late] == [4]
    assert late[0].stream_time == at(87400)
    counted = sum(r["count"] for r in words.windowed_counts(raw).collect())
    assert counted == 5
    short = sum(r["count"] for r in words.windowed_counts(raw, grace_seconds=3600).collect())
    assert short == 3  # the first record and the two near 87400 s survive a one-hour grace


def test_region_scenario(spark):
    log = envelope(spark, in_order([("ann", "north"), ("ben", "coast"), ("cem", "hills"), ("ben", "north")]))
    clicks = envelope(spark, in_order([("ann", be(40)), ("ben", be(2)), ("dot", be(9)), ("cem", be(5)), ("ben", be(8))], start_seconds=100))
    got = dict(regions.region_totals(regions.usable_clicks(clicks), regions.current_regions(log)).select("region", "clicks").collect())
    assert got == {"north": 50, "hills": 5, "UNKNOWN": 9}


def test_region_validation_and_deletes(spark):
    log = envelope(spark, in_order([("u1", "europe"), ("u1", None), ("u2", ""), ("u3", "x")]))
    clicks = envelope(spark, in_order([("u1", be(5)), ("u2", be(7)), ("u3", be(0)), ("u3", be(-1)), ("u2", be(-2)),
                                        ("u3", b"\x00\x01\x02"), (None, be(9))], start_seconds=100))
    c, r = regions.usable_clicks(clicks), regions.current_regions(log)
    assert dict(regions.region_totals(c, r).select("region", "clicks").collect()) == {"UNKNOWN": 5, "x": 0}
    rejects = {(x.offset, x.reason) for x in regions.region_click_rejects(c, r).collect()}
    assert rejects == {(1, "empty_region"), (3, "negative_clicks"), (4, "empty_region,negative_clicks")}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_region_total_overflow_is_an_error(spark, ansi):
    log = envelope(spark, in_order([("u1", "r"), ("u2", "r")]))
    clicks = envelope(spark, in_order([("u1", be(2**63 - 1)), ("u2", be(1))]))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="overflow"):
            regions.region_totals(regions.usable_clicks(clicks), regions.current_regions(log)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_as_of_keeps_clicks_with_the_region_of_their_time(spark):
    log = envelope(spark, [(b"u1", b"europe", at(0), 0, 0), (b"u1", b"usa", at(500), 0, 1)])
    clicks = envelope(spark, [(b"u1", be(1), at(10 + i), 0, i) for i in range(5)]
                      + [(b"u1", be(1), at(1000 + i), 1, i) for i in range(7)])
    c = regions.usable_clicks(clicks)
    rows = regions.clicks_region_as_of(c, log, bucket_seconds=60)
    assert dict(regions.totals_of_rows(rows).collect()) == {"europe": 5, "usa": 7}
    final = regions.region_totals(c, regions.current_regions(log)).select("region", "clicks").collect()
    assert dict(final) == {"usa": 12}


def test_long_codec_round_trip(spark):
    values = [123, -1, -(2**63), 2**63 - 1, 0]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    back = df.select(be_bytes_to_long(long_to_be_bytes(F.col("n"))).alias("m")).collect()
    assert [r.m for r in back] == values
    assert spark.createDataFrame([(b"\x00\x01\x02",)], "b binary").select(be_bytes_to_long("b")).first()[0] is None


def test_order_dates_both_forms(spark):
    payloads = ['{"orderId":1,"orderDate":[2021,7,4],"orderTotal":1.5,"productId":1,"customerId":2}',
                '{"orderId":2,"orderDate":"2021-07-04","orderTotal":1.5,"productId":1,"customerId":2,"note":"x"}',
                '{"orderId":3,"orderDate":"2021-13-04","productId":1,"customerId":2}',
                '{"orderId":"4","productId":1}', '{"orderId":5}']
    raw = envelope(spark, in_order([(be(i), p) for i, p in enumerate(payloads)]))
    d = {r.offset: (r.status, r.order_date, r.product_id) for r in decode_orders(raw).collect()}
    assert d[0] == ("ok", dt.date(2021, 7, 4), 1) and d[1] == ("ok", dt.date(2021, 7, 4), 1)
    assert d[2][0] == "malformed" and d[3][0] == "malformed"
    assert d[4] == ("ok", None, None)


def test_order_enrichment_scenario(spark):
    prices = ["3.10", "18.00", "7.45", "22.20", "0.95", "61.30"]
    totals = ["6.20", "18.00", "14.90", "44.40", "9.50", "61.30"]
    cust = envelope(spark, in_order([(be(100 + i), '{"customerId":%d,"customerName":"customer-%d"}' % (100 + i, 100 + i))
                                     for i in range(6)] + [(be(999), None)]))
    prod = envelope(spark, in_order([(be(100 + i), '{"productId":%d,"productName":"product-%d","productPrice":%s}'
                                      % (100 + i, 100 + i, prices[i])) for i in range(6)]))
    order_rows = [(be(i + 1), '{"orderId":%d,"orderDate":[2024,1,1],"orderTotal":%s,"productId":%d,"customerId":%d}'
                   % (i + 1, totals[i], 100 + i, 100 + i)) for i in range(6)]
    order_rows += [(be(7), '{"orderId":7,"orderDate":"2024-01-01","orderTotal":1,"productId":105,"customerId":100}'),
                   (be(8), '{"orderId":8,"orderTotal":1,"productId":100,"customerId":999}'),
                   (be(9), '{"orderId":9,"orderTotal":1,"productId":999,"customerId":100}')]
    o = orders.usable_orders(envelope(spark, in_order(order_rows)))
    c, p = orders.current_customers(cust), orders.current_products(prod)
    out = {r.order_key: r for r in orders.enrich(o, c, p).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 7]
    assert out[3].product.productPrice == Decimal("7.45") and out[3].order.orderTotal == Decimal("14.90")
    assert out[7].customer.customerName == "customer-100" and out[7].product.productName == "product-105"
    missing = {r.order_key: r.reason for r in orders.missing_lookups(o, c, p).collect()}
    assert missing == {8: "no_customer", 9: "no_product"}


def test_tick_decoder_keeps_identity(spark):
    raw = envelope(spark, [(b" AB", b'{ "symbol" : "AB",\n "price" : "3.25" }', at(1), 3, 7)])
    r = decode_ticks(raw).first()
    assert (r.partition, r.offset, r.key, r.symbol, r.price, r.status) == (3, 7, " AB", "AB", Decimal("3.250"), "ok")


def test_validation_can_be_fatal(spark):
    log = envelope(spark, in_order([("u1", "europe"), ("u2", "")]))
    clicks = envelope(spark, in_order([("u1", be(5)), ("u2", be(7))], start_seconds=100))
    rows = regions.clicks_with_region(regions.usable_clicks(clicks), regions.current_regions(log))
    assert dict(regions.totals_of_rows(rows).collect()) == {"europe": 5}
    with pytest.raises(Exception, match="invalid click row"):
        regions.totals_of_rows(rows, fail=True).collect()
