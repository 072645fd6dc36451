"""Streams with stateful processors run in applications that are started in any folder."""

import os
import subprocess
import sys

import pytest

from tests import fixtures
from tests.conftest import ROOT

APPLICATION = """
import sys
sys.path.insert(0, sys.argv[1])
from eventkit.plans import streams
from eventkit.session import build_session
spark = build_session("local[2]", 2)
print("rows", getattr(streams, sys.argv[3])(spark, sys.argv[2]).count())
"""


@pytest.mark.parametrize("query, rows", [("stream_cart_reminders", 2), ("stream_user_histories", 3),
                                         ("stream_user_type_counts", 3),
                                         ("stream_user_bounded_history_ttl", 3)])
def test_processors_load_where_the_library_cannot_be_imported(spark, tmp_path, query, rows):
    events = [(1, "a", "add", "s1", 2, 0), (2, "b", "add", "s1", 1, 1), (3, "a", "add", "s2", 1, 3)]
    fixtures.cart_events(spark, events, hours=True).write.parquet(f"{tmp_path}/in/cart_events.parquet")
    # Another application must not use the gateway and the paths of the session of the tests.
    own = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY") and k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", APPLICATION, ROOT, f"{tmp_path}/in", query],
                          cwd=tmp_path, env=own, capture_output=True, text=True, timeout=300)
    assert f"rows {rows}" in done.stdout, done.stderr[-2000:]
