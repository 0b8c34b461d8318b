"""The command line lists the queries and writes a query's result."""

from __future__ import annotations

import pytest

from basketflow.__main__ import main, query_names
from basketflow.plans import queries as q


def test_lists_every_query(capsys):
    main(["list"])
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == query_names()
    assert "kpi_top_products" in listed and "full_refresh_bronze_to_gold" in listed
    assert len(listed) == 106


def test_run_writes_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "top")
    main(["run", "kpi_top_products", small_dir, "--output", out])
    written = spark.read.parquet(out)
    expected = q.kpi_top_products(spark, small_dir)
    assert sorted(written.collect()) == sorted(expected.collect())


def test_unknown_query_is_refused(spark, small_dir):
    with pytest.raises(SystemExit):
        main(["run", "no_such_query", small_dir])
