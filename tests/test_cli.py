import os

import pyarrow.parquet as pq
import pytest

from clickweave.__main__ import main, resolve
from clickweave.plans import windowed


def test_resolve_names_a_plan_function():
    assert resolve("windowed.url_view_count") is windowed.url_view_count
    for bad in ["url_view_count", "nope.url_view_count", "windowed.nope"]:
        with pytest.raises(SystemExit):
            resolve(bad)


def test_main_writes_the_job_result(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "out")
    main(["windowed.url_view_count", tables, out])
    expected = windowed.url_view_count(spark, tables)
    got = pq.read_table(out)
    assert got.schema.names == expected.columns
    assert got.num_rows == expected.count()


def test_main_passes_parameters_and_runs_stream_jobs(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["windowed.url_view_count", tables, str(tmp_path / "batch"), "--param", "size=3600000"])
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{tables}/click_log.parquet").write.parquet(f"{landing}/click_log.parquet")
    main(["streaming.url_view_count_stream", landing, str(tmp_path / "stream"), "--checkpoint", str(tmp_path / "at"),
          "--param", "size=3600000"])
    batch, stream = (spark.read.parquet(str(tmp_path / x)) for x in ("batch", "stream"))
    columns = ["url", "window_start_ms", "cnt"]
    assert batch.count() > 0 and batch.select(columns).exceptAll(stream.select(columns)).isEmpty()
    with pytest.raises(SystemExit):
        main(["streaming.url_view_count_stream", tables, str(tmp_path / "x")])


def test_main_writes_second_outputs(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    read = lambda name: spark.read.parquet(str(tmp_path / name))
    for job, parameter, source, key in [("feeds.click_lines_ingest", "rejects", "click_lines", "line_id"),
                                        ("feeds.click_log_clean", "quarantine", "click_log", "seq")]:
        main([job, tables, str(tmp_path / job), "--param", f"{parameter}={tmp_path / parameter}"])
        kept, other = read(job).select(key), read(parameter).select(key)
        assert not other.isEmpty() and kept.intersect(other).isEmpty()
        expected = spark.read.parquet(f"{tables}/{source}.parquet").select(key).distinct()
        assert kept.union(other).exceptAll(expected).isEmpty() and expected.exceptAll(kept.union(other)).isEmpty()
    main(["feeds.split_stream", tables, str(tmp_path / "all"), "--param", f"routes={tmp_path / 'routes'}"])
    assert read("all").count() == read("routes").count()
    assert read("routes/route=first").select("user_name").distinct().collect() == [("harvest_bot",)]
