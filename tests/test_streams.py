"""Test that streaming results match batch results across micro-batches, restarts and crashes."""

import json
import logging
import os
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, udf

from candlewick.operators import delivery, forest
from candlewick.operators.features import feature_table
from candlewick.operators.messages import decode_features, read_payloads
from candlewick.operators.running_stats import running_statistics
from candlewick.operators.scaling import Scaler
from candlewick.operators.splitting import time_split
from candlewick.plans.train import train_on_unscaled
from candlewick.queries import streams
from candlewick.queries.bars import clean_bars
from candlewick.queries.market_data import TABLES, load, location
from candlewick.schemas import (
    CLEAN_BAR,
    MESSAGE,
    PRICE_FILE_NAMES,
    REJECTED_UPDATE,
    STATISTICS_PAYLOAD,
)
from candlewick.sources import downloads
from candlewick.sources.models import load_model
from candlewick.sources.outputs import VersionedOutput
from candlewick.sources.tables import AppendTable, LiveTable
from candlewick.sources.topics import KAFKA_RECORD, SavedRecords, open_topic
from candlewick.streaming import bars, boards, monitoring, scoring, statistics
from candlewick.streaming.deduplication import start_deduplication
from candlewick.streaming.reconciliation import start_reconciliation
from candlewick.streaming.runner import StreamRun, wait_for
from tests import market
from tests.compare import assert_same_table, run_reference_query


class ReplayHarness:
    """Replays a table in three batches, restarting the stream for each and simulating one crash."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark, self.data_dir = spark, data_dir
        self.source = f"{work_dir}/source"
        self.output = f"{work_dir}/output"
        self.run = StreamRun(f"{work_dir}/checkpoint")

    def through(self, table_name, start):
        schema = TABLES[table_name]
        rows = sorted(
            market.make_edge_case_tables()[table_name],
            key=lambda row: row[schema.names[0]],
        )
        source = AppendTable(self.spark, self.source, schema)
        for batch_id, batch in enumerate([rows[:12], rows[12:90], rows[90:]]):
            source.append(
                market.table(self.spark, batch[::-1], schema), f"part-{batch_id}"
            )
            stream = start()
            wait_for(getattr(stream, "query", stream))
            if batch_id == 1:
                self.forget_commit(batch_id)
        return stream

    def forget_commit(self, batch_id):
        """Delete the batch's commit log entry to simulate a crash between write and commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            Path(self.run.checkpoint, "commits", name).unlink()

    def job(self, table_name, start, *leading_args):
        return self.through(
            table_name, lambda: start(*leading_args, self.source, self.output, self.run)
        )

    def published(self, payload_schema):
        return read_payloads(open_topic(self.spark, self.output).read(), payload_schema)

    def appended(self, schema):
        return AppendTable(self.spark, self.output, schema).read()

    def expected(self, query_name):
        return run_reference_query(query_name, self.data_dir)


@pytest.fixture
def replay(spark, odd_market, tmp_path):
    return ReplayHarness(spark, odd_market, tmp_path)


def test_running_statistics_match_hand_computed_values(spark):
    ticks = [("A", price, 10 * price) for price in range(1, 6)]
    ticks += [
        ("A", None, 90),
        ("", 9, 9),
        ("A", 3, None),
        ("A", 3.0001, 40),
        *[("Z", 0, None)] * 5,
    ]
    payloads = [
        json.dumps({"ticker": t, "Adj Close": p, "Volume": v}) for t, p, v in ticks
    ]
    stats_df = running_statistics(
        market.table(spark, market.make_messages(payloads), MESSAGE)
    )
    assert stats_df.orderBy("seq").drop("seq", "date").collect() == [
        ("A", 3, 1, 5, 30, 1.6667, "UP", 5),
        ("A", 3, 1, 5, 40, 1.6667, "UP", 5),
        ("A", 3, 1, 5, 40, 1.0, "DOWN", 6),
        ("A", 3.000014, 1, 5, 40, 1.0, "UP", 7),
        ("Z", 0, 0, 0, 0, 1.0, "DOWN", 5),
    ]


def test_constant_price_never_trends_up_over_long_series(spark):
    payload = lit('{"ticker": "K", "Adj Close": 0.3}').alias("payload")
    messages_df = spark.range(200_000).select(col("id").alias("seq"), payload)
    label_counts_df = running_statistics(messages_df).groupBy("trend_label").count()
    assert label_counts_df.collect() == [("DOWN", 199_996)]


def test_skewed_ticker_with_null_prices_warms_up_until_fifth_price(
    spark, eager_splitting
):
    payloads = [
        json.dumps({"ticker": "A", "Adj Close": None if i % 50 else 1})
        for i in range(400)
    ]
    messages = market.make_messages(payloads)
    skipped_df = delivery.skipped_messages(
        decode_features(market.table(spark, messages, MESSAGE))
    )
    warm_up_df = (
        skipped_df.filter("reason = 'warm_up'").orderBy("seq").select(*MESSAGE.names)
    )
    assert [row.asDict() for row in warm_up_df.collect()] == messages[:200]


def test_statistics_consumer(spark, replay, caplog):
    with caplog.at_level(logging.INFO, "candlewick"):
        replay.job("feature_messages", statistics.start_statistics, spark)
    assert_same_table(
        replay.published(STATISTICS_PAYLOAD), replay.expected("running_stats_stream")
    )
    batches = [
        record.args
        for record in caplog.records
        if "statistics messages" in record.message
    ]
    assert [batch_id for batch_id, *_ in batches] == [0, 1, 1, 2]
    assert (
        sum(n for _, n, _ in set(batches))
        == replay.expected("running_stats_stream").num_rows
    )


def test_backfill_seeds_stream_state_on_first_start_only(
    spark, odd_market, replay, tmp_path
):
    messages_path = location(odd_market, "feature_messages")
    handover_path = f"{tmp_path}/handover"
    for _ in range(2):
        statistics.backfill_statistics(
            spark, messages_path, replay.output, handover_path, last_seq=100
        )
    replay.job(
        "feature_messages",
        partial(statistics.start_statistics, handover=handover_path),
        spark,
    )
    assert_same_table(
        replay.published(STATISTICS_PAYLOAD), replay.expected("running_stats_stream")
    )


def test_two_streams_can_share_a_sink(spark, odd_market, replay, tmp_path):
    messages_path = location(odd_market, "feature_messages")
    for name in ("one", "other"):
        run = StreamRun(f"{tmp_path}/{name}")
        wait_for(statistics.start_statistics(spark, messages_path, replay.output, run))
    assert (
        replay.appended(MESSAGE).count()
        == 2 * replay.expected("running_stats_stream").num_rows
    )


def test_trend_alerts(spark, replay):
    replay.job("feature_messages", statistics.start_trend_alerts, spark)
    alerts_df = replay.published(statistics.ALERT_PAYLOAD)
    assert_same_table(alerts_df, replay.expected("trend_changes_stream"))


def test_deduplication_keeps_first_delivery(spark, replay):
    replay.job("feature_messages", start_deduplication, spark)
    expected = replay.expected("first_delivery_stream").select(MESSAGE.names)
    assert_same_table(replay.appended(MESSAGE), expected)


@pytest.mark.parametrize(
    ("start", "schema", "result"),
    [
        (
            monitoring.start_decoding,
            monitoring.DECODED_MESSAGE,
            "decode_feature_messages",
        ),
        (
            monitoring.start_dead_letters,
            delivery.SKIPPED_MESSAGE_SCHEMA,
            "skipped_messages",
        ),
    ],
)
def test_append_tables_match_batch_results(spark, replay, start, schema, result):
    replay.job("feature_messages", start, spark)
    assert_same_table(replay.appended(schema), replay.expected(result))


@pytest.mark.parametrize(
    ("topic", "start", "result"),
    [
        ("feature_messages", monitoring.start_message_counts, "message_counts"),
        ("feature_messages", boards.start_ticker_stats, "current_ticker_stats"),
        ("prediction_messages", boards.start_signal_board, "live_signal_board"),
    ],
)
def test_live_tables_match_batch_results(spark, replay, topic, start, result):
    assert_same_table(
        replay.job(topic, start, spark).table.read(), replay.expected(result)
    )


def test_drift_monitor(spark, odd_market, replay):
    train_df = time_split(load(spark, odd_market, "feature_rows")).train
    board = replay.job("feature_messages", monitoring.start_drift_monitor, train_df)
    assert_same_table(board.table.read(), replay.expected("feature_drift_stream"))


def test_scoring_consumer_matches_batch_scoring(spark, models, replay):
    replay.job("feature_messages", scoring.start_scoring, spark, models)
    published_df = replay.published(scoring.SIGNAL_PAYLOAD).drop("model_version")
    scorable_df = spark.createDataFrame(replay.expected("scorable_messages"))
    expected_df = forest.score(scorable_df, load_model(spark, models).model)
    assert_same_table(published_df, expected_df.select(*published_df.columns))
    assert any(
        '"ticker":null' in row.payload for row in replay.appended(MESSAGE).collect()
    )


def test_interval_trigger_picks_up_messages_while_running(spark, odd_market, replay):
    run = StreamRun(replay.run.checkpoint, interval="100 milliseconds")
    query = statistics.start_statistics(spark, replay.source, replay.output, run)
    try:
        open_topic(spark, replay.source).append(
            load(spark, odd_market, "feature_messages"), "all"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(
        replay.published(STATISTICS_PAYLOAD), replay.expected("running_stats_stream")
    )


def test_new_bar_features(spark, odd_market, replay, tmp_path):
    history_df = clean_bars(spark, odd_market)
    rejected_path = f"{tmp_path}/unused"
    replay.through(
        "bar_updates",
        lambda: bars.start_bar_features(
            history_df, replay.source, replay.output, rejected_path, replay.run
        ),
    )
    features_df = replay.appended(bars.NEW_FEATURE_ROW)
    assert_same_table(features_df, replay.expected("new_bar_feature_stream"))
    rejected_df = AppendTable(spark, rejected_path, REJECTED_UPDATE).read()
    n_invalid = (
        len(market.make_edge_case_tables()["bar_updates"])
        - replay.expected("valid_updates").num_rows
    )
    assert rejected_df.filter("reason <> 'not_a_new_day'").count() == n_invalid
    assert rejected_df.join(features_df, "update_id").isEmpty()


def test_new_bars_are_scaled_once_with_training_ranges(
    spark, odd_market, replay, tmp_path
):
    history_df = clean_bars(spark, odd_market)
    models_path = f"{tmp_path}/models"
    rejected_path = f"{tmp_path}/unused"
    train_on_unscaled(feature_table(history_df), models_path, market.SMALL_FOREST)
    paths = (replay.source, models_path, replay.output, rejected_path)
    replay.through(
        "bar_updates", lambda: bars.start_bar_scoring(history_df, *paths, replay.run)
    )
    scaler = Scaler.from_table(
        spark.createDataFrame(replay.expected("fit_feature_scaler"))
    )
    scaled_df = scaler.apply(
        spark.createDataFrame(replay.expected("new_bar_feature_stream"))
    )
    model = load_model(spark, models_path).model
    expected_df = forest.score(scaled_df.withColumnRenamed("update_id", "seq"), model)
    published_df = replay.published(scoring.SIGNAL_PAYLOAD).drop(
        "date", "model_version"
    )
    assert_same_table(published_df, expected_df.select(*published_df.columns))

    messages_path = location(odd_market, "feature_messages")
    other_run = StreamRun(f"{tmp_path}/other")
    wait_for(
        scoring.start_scoring(
            spark, models_path, messages_path, replay.output, other_run
        )
    )
    expected_total = expected_df.count() + replay.expected("scorable_messages").num_rows
    assert replay.appended(MESSAGE).count() == expected_total


def test_model_swap_takes_effect_exactly_at_midpoint(spark, odd_market):
    seqs = sorted(
        message["seq"] for message in market.make_edge_case_tables()["feature_messages"]
    )
    first_half = set(seqs[: len(seqs) // 2])
    scorable_seqs = run_reference_query("scorable_messages", odd_market)[
        "seq"
    ].to_pylist()
    scored_df = streams.score_stream_model_swap(spark, odd_market).select(
        "seq", "model_version"
    )
    assert sorted(scored_df.collect()) == [
        (seq, 1 if seq in first_half else 2) for seq in sorted(scorable_seqs)
    ]


def test_both_consumers_process_all_eligible_messages(spark, odd_market):
    joined_df = streams.run_both_consumers(spark, odd_market)
    score_cols = ["seq", "ticker"]
    trend_cols = ["seq", "ticker", "trend_label", "data_points"]
    assert_same_table(
        joined_df.filter("scored").select(score_cols),
        run_reference_query("scorable_messages", odd_market).select(score_cols),
    )
    assert_same_table(
        joined_df.dropna(subset="trend_label").select(trend_cols),
        run_reference_query("running_stats_stream", odd_market).select(trend_cols),
    )
    assert {row.agree for row in joined_df.collect()} == {True, False, None}


def make_tick_payload(ticker, price):
    return json.dumps({"ticker": ticker, "Adj Close": price})


def test_files_with_old_modification_times_are_not_skipped(spark, replay):
    for days_old, message in zip((0, 8), market.make_messages(["{}", "{}"])):
        open_topic(spark, replay.source).append(
            market.table(spark, [message], MESSAGE), f"d{days_old}"
        )
        for file in Path(replay.source, f"d{days_old}").iterdir():
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        wait_for(
            monitoring.start_decoding(spark, replay.source, replay.output, replay.run)
        )
    assert replay.appended(monitoring.DECODED_MESSAGE).count() == 2


def test_backfill_handover_tracks_offsets_per_partition(spark, replay, tmp_path):
    source = f"records:{replay.source}"
    handover_path = f"{tmp_path}/handover"

    def append_records(partition, offsets):
        records = [
            market.make_kafka_record(
                partition, n, make_tick_payload(f"T{partition}", n)
            )
            for n in offsets
        ]
        records_df = market.table(spark, records, KAFKA_RECORD)
        open_topic(spark, source).table.append(records_df, f"{partition}-{offsets[0]}")

    append_records(0, range(30))
    append_records(1, range(6))
    for partition, offsets in [(1, range(6, 12)), (2, range(5))]:
        statistics.backfill_statistics(
            spark, source, replay.output, handover_path, last_seq=2**40
        )
        append_records(partition, offsets)
    wait_for(
        statistics.start_statistics(
            spark, source, replay.output, replay.run, handover_path
        )
    )
    published = (
        replay.published(STATISTICS_PAYLOAD).select("ticker", "data_points").collect()
    )
    tick_counts = {"T0": 30, "T1": 12, "T2": 5}
    assert sorted(published) == [
        (t, n) for t in tick_counts for n in range(5, tick_counts[t] + 1)
    ]


def test_backlog_commits_incrementally_and_resumes_after_crash(
    spark, odd_market, replay, monkeypatch
):
    run = StreamRun(replay.run.checkpoint, step_rows=150)
    source = open_topic(spark, replay.source)
    source.append(load(spark, odd_market, "feature_messages"), "backlog")
    step_ids, original_emit = [], statistics.emit

    def emit_and_crash_once(df, topic, step_id, description):
        step_ids.append(step_id)
        original_emit(df, topic, step_id, description)
        assert step_ids != [0, 1, 2], "crash"

    monkeypatch.setattr(statistics, "emit", emit_and_crash_once)
    start = partial(
        statistics.start_statistics, spark, replay.source, replay.output, run
    )
    with pytest.raises(StreamingQueryException, match="crash"):
        wait_for(start())
    wait_for(start())
    assert step_ids == [0, 1, 2, 2, 3]
    assert_same_table(
        replay.published(STATISTICS_PAYLOAD), replay.expected("running_stats_stream")
    )

    source.append(
        market.table(
            spark, [{"seq": 9999, "payload": make_tick_payload("A", 1)}], MESSAGE
        ),
        "one",
    )
    wait_for(start())
    state_changes_df = (
        VersionedOutput(spark, f"{run.checkpoint}/carried/totals")
        .current()
        .read("changes")
    )
    assert state_changes_df.select("ticker", "seq").collect() == [("A", 9999)]


def test_running_ingest_picks_up_large_hidden_and_quoted_files(
    spark, replay, monkeypatch
):
    monkeypatch.setattr(
        bars, "open_download", partial(downloads.PriceFolder, split_above=500)
    )
    csv_by_ticker = {
        "_B": market.format_price_file([market.make_bar()]),
        "LARGE": market.format_price_file(
            [market.make_bar(on=day_offset) for day_offset in range(50)]
        ),
        "Q": market.format_price_file(
            [market.make_bar(note='"a\nb"')], ["note", *PRICE_FILE_NAMES]
        ),
    }
    Path(replay.source).mkdir()
    run = StreamRun(replay.run.checkpoint, interval="100 milliseconds")
    query = bars.start_file_ingest(spark, replay.source, replay.output, run)
    try:
        for ticker, content in csv_by_ticker.items():
            (temp_file := Path(replay.source, "partial")).write_text(content)
            temp_file.rename(Path(replay.source, f"{ticker}.csv"))
        query.processAllAvailable()
    finally:
        query.stop()
    counts = replay.appended(CLEAN_BAR).groupBy("ticker").count().collect()
    assert dict(counts) == {"_B": 1, "LARGE": 50, "Q": 1}


def test_reconciliation_joins_on_source_message_and_counts_redeliveries_once(
    spark, replay
):
    topics = [
        SavedRecords(spark, f"{replay.source}/{name}")
        for name in ("signals", "statistics")
    ]
    signal = json.dumps({"ticker": "A", "adj_close": 0.5})
    stats = json.dumps({"ticker": "A", "trend_label": "UP", "data_points": 5})
    batches = [
        (0, [(0, 0, signal, 7), (0, 1, signal, 8), (1, 0, "{}", 9), (1, 1, signal)]),
        (1, [(0, 0, stats, 8), (0, 1, stats, 8), (0, 2, stats, 10)]),
        (0, [(0, 1, signal, 8), (0, 2, signal, 8)]),
    ]
    for batch_id, (topic_index, records) in enumerate(batches):
        records_df = market.table(
            spark,
            [market.make_kafka_record(*record) for record in records],
            KAFKA_RECORD,
        )
        topics[topic_index].table.append(records_df, f"part-{batch_id}")
        records = (topic.records(streaming=True) for topic in topics)
        board = start_reconciliation(*records, replay.output, replay.run)
        wait_for(board.query)
        if batch_id == 1:
            replay.forget_commit(batch_id)
    assert sorted(board.table.read().collect()) == [
        (7, 0, "A", 0, None, 0.5, None, None, 0),
        (8, 0, "A", 1, 0, 0.5, "UP", 5, 2),
        (9, 1, None, 0, None, None, None, None, 0),
        (10, 0, "A", None, 2, None, "UP", 5, 0),
    ]


def test_records_are_read_once_before_merge_and_reprocessed_after_failure(
    spark, replay, monkeypatch
):
    topics = [
        SavedRecords(spark, f"{replay.source}/{name}")
        for name in ("signals", "statistics")
    ]
    # Synthetic records: a redelivery, a malformed payload, and one with no source reference.
    input_records = [
        (0, 0, '{"ticker": "A"}', 7),
        (0, 1, '{"ticker": "A"}', 7),
        (1, 0, "{", 9),
        (1, 1, ""),
    ]
    records_df = market.table(
        spark,
        [market.make_kafka_record(*record) for record in input_records],
        KAFKA_RECORD,
    )
    topics[0].table.append(records_df, "all")
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_before_merge = []
    count_row = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()

    def run_reconciliation():
        records = (
            topic.records(streaming=True).filter(count_row()) for topic in topics
        )
        board = start_reconciliation(*records, replay.output, replay.run)
        wait_for(board.query)
        return board.table.read()

    def failing_update(*_):
        rows_read_before_merge.append(rows_read.value)
        raise OSError("the table cannot be written")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "update", failing_update)
        run_reconciliation()
    assert rows_read_before_merge == [len(input_records)]
    reconciled_df = run_reconciliation().select(
        "seq", "ticker", "prediction_offset", "n_redelivered"
    )
    assert sorted(reconciled_df.collect()) == [(7, "A", 0, 1), (9, None, 0, 0)]
    assert rows_read.value == 2 * len(input_records)
