"""The word-count streams on a made-up feed cut into several files."""

from collections import Counter
from datetime import datetime, timedelta

from reelstack.plans import stream_jobs

SCHEMA = "line_id long, sent_at timestamp, received_at timestamp, value string"


def feed():
    start = datetime(2024, 12, 25)
    lines = [(i, None, start + timedelta(minutes=7 * i), f"a w{i % 5}  b") for i in range(200)]
    return [*lines, lines[3], lines[150]]


def write(spark, lines, folder, mode="append"):
    spark.createDataFrame(lines, SCHEMA).coalesce(1).write.mode(mode).parquet(f"{folder}/feed_lines.parquet")


def test_files_in_any_order_with_restart(spark, scratch_dir):
    lines = feed()
    want = Counter(w for _, _, _, v in lines[:200] for w in v.split(" "))
    seconds = {(t, w) for _, _, t, v in lines for w in v.split(" ")}
    for part in (lines[120:], lines[:60]):
        write(spark, part, scratch_dir)
    stream_jobs.stream_total_word_counts_run(spark, scratch_dir, scratch_dir + "/t").count()
    stream_jobs.stream_batch_word_counts_run(spark, scratch_dir, scratch_dir + "/b").count()
    write(spark, lines[50:130], scratch_dir)
    for _ in range(2):
        totals = stream_jobs.stream_total_word_counts_run(spark, scratch_dir, scratch_dir + "/t")
        assert {r["word"]: r["count"] for r in totals.collect()} == want
        counts = stream_jobs.stream_batch_word_counts_run(spark, scratch_dir, scratch_dir + "/b").collect()
        assert len(counts) == len(seconds) and sum(r["count"] for r in counts) == sum(want.values())


def test_repeated_and_empty_batches_keep_totals(spark, scratch_dir):
    from reelstack.streaming.word_counts import _update, published_totals

    take, lines = _update(scratch_dir, per_second=False), feed()
    frame = spark.createDataFrame(lines, SCHEMA)
    first, rest = frame.where("line_id < 90"), frame.where("line_id >= 70")
    for epoch, batch in ((0, first), (0, first), (1, frame.limit(0)), (2, rest), (2, rest), (4, first)):
        take(batch, epoch)
    want = Counter(w for _, _, _, v in lines[:200] for w in v.split(" "))
    assert {r["word"]: r["count"] for r in published_totals(spark, scratch_dir).collect()} == want
