"""The command-line runner writes a query's result."""

import os
import tempfile

from riverbed.__main__ import main
from riverbed.plans import clickstream


def test_cli_writes_the_query_result(spark, small_root):
    out = os.path.join(tempfile.mkdtemp(prefix="riverbed-cli-"), "uv")
    main(["clickstream.unique_visitors", "--root", small_root, "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in clickstream.unique_visitors(spark, small_root).collect())
