import datetime as dt
import os

from wideclass.plans.units import positive_probability, ridge_unit
from wideclass.streaming import counts, feed
from wideclass.streaming.changelog import run_to_end

JAN = dt.datetime(2025, 1, 1)
FEB = dt.datetime(2025, 2, 1)


def day(n: int) -> dt.datetime:
    return JAN + dt.timedelta(days=n)


FEEDBACK_SCHEMA = "feedback_id bigint, ID bigint, snapshot_at timestamp, TARGET int, labelled_at timestamp, source string"


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run_feedback(spark, landing, log_dir, ck):
    schema = spark.read.parquet(landing).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    run_to_end(counts.start_feedback_counts(stream, log_dir, ck))


def test_label_counts_retract_replaced_verdicts(spark, tmp_path):
    landing, log_dir, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    feed_keys = spark.createDataFrame([(1, JAN), (2, JAN), (4, FEB)], "ID bigint, snapshot_at timestamp")
    # Invented verdicts, delivered in three batches with a restart before the last.
    land(spark, [(1, 1, JAN, 0, day(40), "survey"), (2, 2, JAN, 1, day(40), "branch")], FEEDBACK_SCHEMA, landing)
    land(
        spark,
        [
            (3, 1, JAN, 1, day(80), "survey"),  # flips key 1
            (4, 2, JAN, 0, day(40), "branch"),  # ties key 2 and disagrees
            (5, 3, JAN, 1, day(45), "survey"),  # key 3 was never delivered
            (2, 2, JAN, 1, day(40), "branch"),  # a repeated delivery
        ],
        FEEDBACK_SCHEMA,
        landing,
    )
    run_feedback(spark, landing, log_dir, ck)
    land(spark, [(6, 1, JAN, 0, day(60), "survey"), (7, 4, FEB, 1, day(70), "call_center")], FEEDBACK_SCHEMA, landing)
    run_feedback(spark, landing, log_dir, ck)
    got = {r.snapshot_at: (r.n_labels, r.n_positive, r.n_orphan) for r in counts.current_monthly_counts(spark, log_dir, feed_keys).collect()}
    # January: key 1 (1, newest), key 3 (1, orphan); key 2 dropped. February: key 4.
    assert got == {JAN: (2, 2, 1), FEB: (1, 1, 0)}
    verdicts = {r.ID: r.TARGET for r in counts.current_verdicts(spark, log_dir).collect()}
    assert verdicts == {1: 1, 3: 1, 4: 1}
    # Once the profile of key 3 is delivered, its label is no orphan any more.
    delivered = feed_keys.union(spark.createDataFrame([(3, JAN)], feed_keys.schema))
    later = counts.current_monthly_counts(spark, log_dir, delivered).collect()
    assert {r.snapshot_at: r.n_orphan for r in later} == {JAN: 0, FEB: 0}


FEED_SCHEMA = "ID bigint, snapshot_at timestamp, received_at timestamp, a double, b double"


def run_feed(spark, landing, log_dir, ck):
    schema = spark.read.parquet(landing).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    run_to_end(feed.start_feed_ingest(stream, ["a", "b"], log_dir, ck))


def test_feed_ingest_applies_corrections_and_removals_across_restarts(spark, tmp_path):
    landing, log_dir, ck = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ck")
    # Invented deliveries.
    land(spark, [(1, JAN, day(2), 1.0, 1.0), (2, JAN, day(2), 2.0, 2.0)], FEED_SCHEMA, landing)
    run_feed(spark, landing, log_dir, ck)
    land(spark, [(1, JAN, day(3), 5.0, 5.0), (2, JAN, day(4), None, 2.0), (2, JAN, day(2), 2.0, 2.0)], FEED_SCHEMA, landing)
    land(spark, [(1, JAN, day(1), 9.0, 9.0)], FEED_SCHEMA, landing)  # a late, older delivery
    run_feed(spark, landing, log_dir, ck)
    got = {(r.ID, r.snapshot_at): (r.received_at, r.n_deliveries, r.features) for r in feed.current_feed(spark, log_dir).collect()}
    assert got == {(1, JAN): (day(3), 3, [5.0, 5.0])}
    assert os.path.isdir(ck)


def test_feed_scoring_keeps_the_newest_delivery_without_python_workers(spark, tmp_path):
    landing, log_dir, ck = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ck")
    # Made-up training rows and deliveries.
    train = spark.createDataFrame([(float(i % 2), [float(i % 2 + i % 3), float(i)]) for i in range(20)], "label double, features array<double>")
    unit = ridge_unit().fit(train)
    land(spark, [(1, JAN, day(3), 5.0, 5.0), (2, JAN, day(2), 2.0, 2.0), (3, JAN, day(2), None, 1.0)], FEED_SCHEMA, landing)
    plans = []
    for rows in ([(1, JAN, day(1), 9.0, 9.0), (2, JAN, day(4), None, 2.0)], [(3, JAN, day(5), 1.0, 7.0), (1, JAN, day(3), 5.0, 5.0)]):
        stream = spark.readStream.schema(FEED_SCHEMA).parquet(landing)
        query = feed.start_feed_scoring(stream, ["a", "b"], unit, log_dir, ck)
        run_to_end(query)
        plans.append(query._jsq.explainInternal(False))
        land(spark, rows, FEED_SCHEMA, landing)
    run_to_end(feed.start_feed_scoring(spark.readStream.schema(FEED_SCHEMA).parquet(landing), ["a", "b"], unit, log_dir, ck))
    winners = spark.createDataFrame([(1, [5.0, 5.0]), (3, [1.0, 7.0])], "ID bigint, features array<double>")
    want = {r.ID: r.score for r in positive_probability(unit.transform(winners)).collect()}
    assert {r.ID: r.score for r in feed.current_scores(spark, log_dir).collect()} == want
    assert not any("Pandas" in plan for plan in plans)
