"""End-to-end tests for job outputs and rerun behaviour."""

import json
from collections import Counter

import pytest

from candlewick.cli import main
from candlewick.operators import reports
from candlewick.operators.messages import decode_features, decode_predictions
from candlewick.plans.maintain import BarStore
from candlewick.plans.prepare import preparation_metrics
from candlewick.plans.publish import PublishResult, publish_feature_messages
from candlewick.plans.report import build_prediction_report, ticker_chart
from candlewick.queries import dataset, predictions
from candlewick.queries.market_data import load, location
from candlewick.sources.outputs import VersionedOutput
from candlewick.sources.topics import open_topic
from tests import market
from tests.compare import assert_same_table, run_reference_query


@pytest.fixture(scope="module")
def in_publishing_order():
    rows = market.make_edge_case_tables()["feature_rows"]
    return sorted(rows, key=lambda row: (row["ticker"], row["date"], row["row_id"]))


def test_publishes_all_rows_in_order(spark, odd_market, in_publishing_order):
    received = sorted(dataset.publish_feature_messages(spark, odd_market).collect())
    assert [list(json.loads(message.payload).items()) for message in received] == [
        list(json.loads(market.make_feature_payload(row)).items())
        for row in in_publishing_order
    ]


def test_limited_batches_are_appended_in_order(
    spark, odd_market, in_publishing_order, tmp_path
):
    source_path = location(odd_market, "feature_rows")
    topic = str(tmp_path)
    n_tickers = len({row["ticker"] for row in in_publishing_order})
    for limit in (3, 2):
        result = publish_feature_messages(spark, source_path, topic, limit)
        assert result == PublishResult(len(in_publishing_order), n_tickers, limit)
    received = decode_features(open_topic(spark, topic).read()).orderBy("seq").collect()
    expected = in_publishing_order[:3] + in_publishing_order[:2]
    assert [message.adj_close for message in received] == [
        row["adj_close"] for row in expected
    ]


def test_publishing_named_batch_is_idempotent(spark, odd_market, tmp_path):
    source_path = location(odd_market, "feature_rows")
    topic = str(tmp_path)
    sent_counts = [
        publish_feature_messages(spark, source_path, topic, 4, "monday").n_sent
        for _ in range(2)
    ]
    assert sent_counts == [4, 0] and open_topic(spark, topic).read().count() == 4


def test_report_preview_stores_only_earliest_messages(spark, tmp_path):
    messages = market.make_messages(["damaged"] * 15 + ["{}"] * 500)
    source_path = location(
        market.write_folder(tmp_path, prediction_messages=messages),
        "prediction_messages",
    )
    preview = build_prediction_report(spark, source_path, f"{tmp_path}/report", limit=5)
    assert (
        preview.read("kpis").first().n_total == 5
        and preview.read("messages").count() == 20
    )


def test_report_rerun_replaces_previous_version(spark, odd_market, tmp_path):
    source_path = location(odd_market, "prediction_messages")
    full_report = build_prediction_report(spark, source_path, str(tmp_path))
    series_df = predictions.ticker_signal_series(spark, odd_market, "A ")
    assert (
        ticker_chart(full_report, "A ").collect()
        == series_df.orderBy("place").collect()
        != []
    )
    corrupt_rows = full_report.read("messages").filter("corrupt = 1").collect()
    assert Counter(row.payload for row in corrupt_rows) == Counter(
        market.CORRUPT_PAYLOADS
    )
    build_prediction_report(spark, source_path, str(tmp_path), limit=50)
    assert (
        VersionedOutput(spark, str(tmp_path)).current().read("kpis").first().n_total
        == 50
    )


def test_snapshot_selects_earliest_messages_by_seq(spark, odd_market):
    decoded_df = decode_predictions(load(spark, odd_market, "prediction_messages"))
    earliest_seqs = sorted(row.seq for row in decoded_df.collect())[:10]
    assert (
        sorted(row.seq for row in reports.snapshot(decoded_df, 10).collect())
        == earliest_seqs
    )


def test_signal_points_match_series_markers(spark, odd_market):
    decoded_df = decode_predictions(load(spark, odd_market, "prediction_messages"))
    up_signals_df = reports.signal_series(decoded_df, "a").dropna(subset="up_price")
    assert_same_table(
        reports.signal_points(decoded_df, "a", "UP"),
        up_signals_df.select("date", "adj_close"),
    )


def make_store(spark, data_dir, base_dir):
    store = BarStore(spark, f"{base_dir}/store")
    store.load_bars(load(spark, data_dir, "daily_bars"))
    store.build_features()
    return store


def test_refresh_handles_split_reordered_interrupted_and_replayed_batches(
    spark, odd_market, tmp_path
):
    store = make_store(spark, odd_market, tmp_path)
    updates_df = load(spark, odd_market, "bar_updates")
    early_df = updates_df.filter("update_id < 150")
    late_df = updates_df.filter("update_id >= 150")
    store.merge_updates(late_df, "late")
    store.refresh(late_df, "late")
    store.refresh(early_df, "early")
    assert_same_table(
        store.bars.read(), run_reference_query("merge_bar_updates", odd_market)
    )
    assert_same_table(
        store.features.read(), run_reference_query("refresh_features", odd_market)
    )
    n_valid = run_reference_query("valid_updates", odd_market).num_rows
    assert store.rejected.read().count() == updates_df.count() - n_valid


def test_sparse_corrections_do_not_rewrite_existing_files(spark, tmp_path):
    history = [
        market.make_bar("A", day, 10.0 + day * 7 % 5)
        for day in range(420)
        if day != 150
    ]
    corrections = [
        {"update_id": day, **market.make_bar("A", day, 30.0)}
        for day in (60, 100, 150, 395)
    ]
    data_dir = market.write_folder(
        tmp_path, daily_bars=history, bar_updates=corrections
    )
    store = make_store(spark, data_dir, tmp_path)
    original_files = {
        *store.features.read().inputFiles(),
        *store.bars.read().inputFiles(),
    }
    store.refresh(load(spark, data_dir, "bar_updates"), "corrections")
    assert original_files < {
        *store.features.read().inputFiles(),
        *store.bars.read().inputFiles(),
    }
    changes_df = (
        VersionedOutput(spark, f"{tmp_path}/store/features").current().read("changes")
    )
    assert changes_df.dropna(subset="ticker").count() == len(corrections) * 21
    assert_same_table(
        store.features.read(), run_reference_query("refresh_features", data_dir)
    )


def test_build_features_does_not_sample_bars_again(
    spark, odd_market, tmp_path, eager_splitting, rows_read
):
    store = BarStore(spark, f"{tmp_path}/store")
    plan = store.load_bars(load(spark, odd_market, "daily_bars"))
    n_bars = store.bars.read().count()
    read_counter = rows_read(f"{tmp_path}/store/bars")
    store.build_features(plan)
    assert n_bars <= read_counter.value <= 2 * n_bars
    assert_same_table(
        store.features.read(), run_reference_query("unscaled_features", odd_market)
    )


def test_refresh_selects_affected_bars_only_once(
    spark, odd_market, tmp_path, eager_splitting, rows_read
):
    store = make_store(spark, odd_market, tmp_path)
    n_bars = store.bars.read().count()
    read_counter = rows_read(f"{tmp_path}/store/bars")
    store.refresh(load(spark, odd_market, "bar_updates"), "updates")
    # Up to five scans: one to look up earlier updates, then a sample and a join each
    # for the affected days and for their bars.
    assert n_bars <= read_counter.value <= 5 * n_bars
    assert_same_table(
        store.features.read(), run_reference_query("refresh_features", odd_market)
    )


@pytest.mark.parametrize("n_stored", [0, 30])
def test_refresh_handles_null_keys_duplicates_and_stale_updates(
    spark, tmp_path, n_stored
):
    null_key_bars = [market.make_bar(None, 25), market.make_bar("A", date=None)]
    history = [market.make_bar("A", day, 10.0 + day * 7 % 5) for day in range(n_stored)]
    incoming_bars = [*null_key_bars, market.make_bar("A", 40, 99.0)]
    incoming_bars += [
        market.make_bar("A", day, 20.0 + day % 3) for day in range(22, 45)
    ]
    updates = [
        {"update_id": update_id, **bar} for update_id, bar in enumerate(incoming_bars)
    ]
    raw_bars = (history + null_key_bars) * 2
    data_dir = market.write_folder(tmp_path, daily_bars=raw_bars, bar_updates=updates)
    store = (
        make_store(spark, data_dir, tmp_path)
        if n_stored
        else BarStore(spark, f"{tmp_path}/new")
    )
    for batch_id, predicate in enumerate(
        ["update_id > 2", "update_id = 2", "update_id < 2"]
    ):
        batch_df = load(spark, data_dir, "bar_updates").filter(predicate)
        store.refresh(batch_df.union(batch_df), f"part-{batch_id}")
    assert_same_table(
        store.features.read(), run_reference_query("refresh_features", data_dir)
    )


def test_cli_prepare_train_and_score_end_to_end(spark, tmp_path):
    def write_download(name, prices):
        history = [market.make_bar("A", day, price) for day, price in enumerate(prices)]
        market.write_files(
            tmp_path / name,
            [{"path": "A.csv", "content": market.format_price_file(history)}],
        )
        return str(tmp_path / name)

    prepared_dir, model_dir, store_dir, topic = (
        f"{tmp_path}/{name}" for name in ("p", "m", "store", "topic")
    )
    first_download = write_download("first", [10.0, 11.0] * 20 + [-1.0, 20.0])
    main(["prepare", first_download, prepared_dir])
    metrics = {
        row[:2]: row[2]
        for row in preparation_metrics(
            VersionedOutput(spark, prepared_dir).current()
        ).collect()
    }
    assert metrics["fault", "non_positive|close"] == metrics["outliers", "close"] == 1
    assert (metrics["label_rows", "1"], metrics["label_percent", "1"]) == (21, 51.22)
    assert (metrics["scaled_min", "adj_close"], metrics["scaled_max", "adj_close"]) == (
        0,
        1,
    )

    main(["train", prepared_dir, model_dir, "--trees", "2"])
    main(
        [
            "prepare",
            other_download := write_download("other", [40.0] * 20),
            prepared_dir,
        ]
    )
    main(["score-download", other_download, model_dir, f"{tmp_path}/scored"])
    scored_df = (
        VersionedOutput(spark, f"{tmp_path}/scored").current().read("predictions")
    )
    assert scored_df.select("place", "adj_close").collect() == [(20, 3.0)]

    data_dir = market.write_folder(
        tmp_path, bar_updates=[{"update_id": 1, **market.make_bar("A", 50, 15.0)}]
    )
    main(["build-store", first_download, store_dir])
    locations = [
        store_dir,
        location(data_dir, "bar_updates"),
        model_dir,
        topic,
        f"{tmp_path}/unused",
    ]
    main(["score-bars", *locations, "--checkpoint", f"{tmp_path}/at"])
    assert decode_predictions(open_topic(spark, topic).read()).first().adj_close == 0.5


def test_cli_bar_store_lifecycle(spark, tmp_path):
    history = [market.make_bar("A", day, 10.0 + day * 7 % 5) for day in range(60)]
    data_dir = market.write_folder(
        tmp_path,
        price_files=[{"path": "A.csv", "content": market.format_price_file(history)}],
        daily_bars=history,
        bar_updates=[
            {"update_id": day, **market.make_bar("A", day, 30.0)}
            for day in (50, 60, 61)
        ],
    )
    store_dir = f"{tmp_path}/store"
    updates_path = location(data_dir, "bar_updates")
    model_dir, topic, unused_dir = (
        f"{tmp_path}/{name}" for name in ("models", "topic", "unused")
    )
    main(["build-store", location(data_dir, "price_files"), store_dir])
    main(["train-on-store", store_dir, model_dir, "--trees", "2"])
    main(
        [
            "score-bars",
            store_dir,
            updates_path,
            model_dir,
            topic,
            unused_dir,
            "--checkpoint",
            f"{tmp_path}/at",
        ]
    )
    assert sorted(row.seq for row in open_topic(spark, topic).read().collect()) == [
        60,
        61,
    ]

    main(["apply-updates", store_dir, updates_path, "monday"])
    main(["compact-store", store_dir])
    features_df = BarStore(spark, store_dir).features.read()
    assert_same_table(features_df, run_reference_query("refresh_features", data_dir))
    assert all("/v000000003-" in file for file in features_df.inputFiles())
