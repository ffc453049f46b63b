"""Stream jobs: a stopped and restarted copy continues where it stopped, and stream
results equal the batch definition."""

import os
from collections import Counter

import pyarrow.parquet as pq

from eventlens.plans import clicks, exports
from eventlens.streaming.runner import StreamRun


def _split_table(src_folder, dst_folder, name, parts):
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    out = os.path.join(dst_folder, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return table, paths


def test_resumable_ingest_after_restart(spark, sf_small, tmp_path):
    src = tmp_path / "src"
    table, parts = _split_table(sf_small, str(src), "page_views", 4)
    run = StreamRun(spark, "ingest-test", root=str(tmp_path / "run"))
    for path, piece in parts[:2]:
        pq.write_table(piece, path)
    first = exports.resumable_view_ingest(spark, str(src), run=run, files_per_trigger=1)
    assert first.count() == parts[0][1].num_rows + parts[1][1].num_rows
    for path, piece in parts[2:]:
        pq.write_table(piece, path)
    again = exports.resumable_view_ingest(spark, str(src), run=run, files_per_trigger=1)
    got = Counter(tuple(r) for r in again.select("seq", "user_name", "url", "ts", "feed").collect())
    want = Counter(zip(*[table.column(c).to_pylist() for c in ("seq", "user_name", "url", "ts", "feed")]))
    assert got == want


def test_stream_filter_equals_batch(spark, odd_dir):
    from oracle import assert_same

    assert_same(exports.user_click_filter(spark, odd_dir), odd_dir, exports.USER_CLICK_FILTER_SQL)


def test_text_export_round_trip(spark, sf_small):
    from oracle import assert_same

    assert_same(exports.click_text_file_export(spark, sf_small), sf_small, exports.CLICK_TEXT_FILE_EXPORT_SQL)


def test_text_export_takes_bounded_batches(spark, sf_small, tmp_path):
    src = tmp_path / "src"
    _, parts = _split_table(sf_small, str(src), "page_views", 3)
    for path, piece in parts:
        pq.write_table(piece, path)
    run = StreamRun(spark, "export-test", root=str(tmp_path / "run"))
    got = exports.click_text_file_export(spark, str(src), run=run, bytes_per_trigger=1)
    assert Counter(got.collect()) == Counter(exports.rendered_clicks(clicks.page_views(spark, str(src))).collect())
    commits = [name for name in os.listdir(os.path.join(run.checkpoint, "commits")) if name.isdigit()]
    assert len(commits) == len(parts)


def _two_runs(spark, sf_small, tmp_path, name, job):
    src = tmp_path / "src"
    _, parts = _split_table(sf_small, str(src), name, 3)
    run = StreamRun(spark, f"{name}-restart", root=str(tmp_path / "run"))
    pq.write_table(parts[0][1], parts[0][0])
    job(spark, str(src), run=run)
    for path, piece in parts[1:]:
        pq.write_table(piece, path)
    return job(spark, str(src), run=run)


def test_word_count_state_survives_restart(spark, sf_small, tmp_path):
    from eventlens.plans import text
    from oracle import assert_same

    out = _two_runs(spark, sf_small, tmp_path, "text_lines", text.streaming_word_count_stream)
    assert_same(out, sf_small, text.STREAMING_WORD_COUNT_SQL)


def test_every_n_partial_groups_survive_restart(spark, sf_small, tmp_path):
    from eventlens.plans import metrics
    from oracle import assert_same

    out = _two_runs(spark, sf_small, tmp_path, "metric_lines", metrics.metric_every_n_avg_stream)
    assert_same(out, sf_small, metrics.METRIC_EVERY_N_AVG_SQL)


def test_running_sum_state_survives_restart(spark, sf_small, tmp_path):
    from eventlens.plans import metrics
    from oracle import assert_same

    out = _two_runs(spark, sf_small, tmp_path, "metric_lines", metrics.metric_running_sum_stream)
    assert_same(out, sf_small, metrics.METRIC_RUNNING_SUM_SQL)


def test_processing_time_and_late_sums_streams(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from eventlens.sources.tables import stream_table
    from eventlens.streaming.runner import run_to_completion
    from eventlens.streaming.windows import late_window_sums_stream, processing_time_counts_stream

    stream = stream_table(spark, sf_small, "metric_lines")
    run = StreamRun(spark, "proc-time", root=str(tmp_path / "pt"))
    counts = processing_time_counts_stream(stream, ["line"])
    q = counts.writeStream.outputMode("update").format("memory").queryName("pt_counts") \
        .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    total = spark.table("pt_counts").agg(F.sum("cnt")).first()[0]
    assert total == spark.read.parquet(os.path.join(sf_small, "metric_lines.parquet")).count()

    rows = spark.createDataFrame([("k", t, 1) for t in (1000, 2000, 6000, 7000, 12000)], "key string, ts long, v int")
    src = tmp_path / "late"
    rows.write.parquet(str(src))
    late_stream = spark.readStream.schema(rows.schema).parquet(str(src))
    run2 = StreamRun(spark, "late", root=str(tmp_path / "late-run"))
    sums = late_window_sums_stream(late_stream, ["key"], "ts", 5000, 3000, 2000, "v")
    q = sums.writeStream.outputMode("update").format("memory").queryName("late_sums") \
        .option("checkpointLocation", run2.checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    got = {r.window_start: r.total for r in spark.table("late_sums").collect()}
    assert got == {0: 2, 5000: 2, 10000: 1}


def test_changelog_stream_survives_restart(spark, sf_small, tmp_path):
    from eventlens.plans import clicks
    from oracle import assert_same

    out = _two_runs(spark, sf_small, tmp_path, "page_views", clicks.user_click_changelog_stream)
    assert_same(out, sf_small, clicks.USER_CLICK_CHANGELOG_SQL)


def test_state_store_processors(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from eventlens.functions.parsing import with_metric_fields
    from eventlens.plans import metrics, text
    from eventlens.sources.tables import stream_table
    from eventlens.streaming.processors import EveryNMean, RunningCount
    from eventlens.streaming.runner import run_to_completion
    from oracle import assert_same

    occ = text.word_occurrences(stream_table(spark, sf_small, "text_lines"))
    counted = occ.groupBy("word").transformWithStateInPandas(
        RunningCount(["line_id", "position"], ["line_id", "position", "word"]),
        "line_id long, position int, word string, running_count long", "Append", "None")
    run = StreamRun(spark, "tws-count", root=str(tmp_path / "count"))
    run_to_completion(counted, run, stateful=True)
    assert_same(spark.read.schema(counted.schema).parquet(run.output), sf_small, text.STREAMING_WORD_COUNT_SQL)

    rows = with_metric_fields(stream_table(spark, sf_small, "metric_lines")).where("valid").select(
        "line_id", "key", F.col("value").cast("long").alias("value"))
    means = rows.groupBy("key").transformWithStateInPandas(
        EveryNMean(3, ["line_id"], "value", "key"), "key string, group_no long, avg_value long", "Append", "None")
    run = StreamRun(spark, "tws-every-n", root=str(tmp_path / "every"))
    run_to_completion(means, run, stateful=True)
    assert_same(spark.read.schema(means.schema).parquet(run.output), sf_small, metrics.METRIC_EVERY_N_AVG_SQL)


def test_dedup_state_survives_restart(spark, sf_small, tmp_path):
    from eventlens.plans import exports
    from oracle import assert_same

    src = tmp_path / "src"
    table, parts = _split_table(sf_small, str(src), "page_views", 2)
    # Put a copy of the first file's last delivery into the second file as well.
    first, second = parts
    dup = first[1].slice(first[1].num_rows - 1, 1)
    run = StreamRun(spark, "dedup-restart", root=str(tmp_path / "run"))
    pq.write_table(first[1], first[0])
    exports.view_dedup_stream(spark, str(src), run=run)
    import pyarrow as pa

    pq.write_table(pa.concat_tables([second[1], dup]), second[0])
    out = exports.view_dedup_stream(spark, str(src), run=run)
    assert_same(out, sf_small, exports.VIEW_DEDUP_STREAM_SQL)
