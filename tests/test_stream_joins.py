"""Stream joins keep only the events that can still find a partner, and write each pair once."""

import pytest

from eventkit.plans import cart_catalog, streams
from eventkit.streaming.runner import read_version
from tests import fixtures
from tests.oracle import rows_of_spark


@pytest.mark.parametrize("stream_fn, batch_fn, left_open", [
    (streams.stream_cart_catalog_interval_join, cart_catalog.cart_catalog_interval_join, {6, 7, 8}),
    (streams.stream_cart_catalog_window_join, cart_catalog.cart_catalog_window_join, {3, 4, 5, 6, 7, 8}),
])
def test_pairs_over_micro_batches(spark, tmp_path, stream_fn, batch_fn, left_open):
    # Events of seconds 2, 3 and 9 come again with the next file, as redelivered copies do.
    views = [(seq, second) for seq, second in enumerate((0, 2, 3, 4, 9, 11, 12), 1)]
    carts = [(seq, second) for seq, second in enumerate((0, 1, 2, 3, 7, 10, 11, 12), 1)]
    source, root = f"{tmp_path}/in", f"{tmp_path}/job"
    for start, end in ((0, 3), (2, 9), (9, 13)):
        own = [(seq, "a", "add", "s", 1, second) for seq, second in carts if start <= second <= end]
        cart = fixtures.cart_events(spark, own)
        cart.coalesce(1).write.mode("append").parquet(f"{source}/cart_events.parquet")
        seen = fixtures.cart_events(spark, [(seq, "a", "add", "p", 1, second) for seq, second in views
                                            if start <= second <= end])
        seen.selectExpr("seq", "user_id", "sku AS product_id", "ts", "arrival_ts").coalesce(1) \
            .write.mode("append").parquet(f"{source}/catalog_events.parquet")
        got = rows_of_spark(stream_fn(spark, source, root=root))
        assert got and got == rows_of_spark(batch_fn(spark, source))
    still_open = read_version(spark, f"{root}/checkpoint/open", 1000, "seq bigint, _side string")
    assert {r.seq for r in still_open.where("_side = 'left'").collect()} == left_open
