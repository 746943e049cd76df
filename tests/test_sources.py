"""Tests for reading downloads and writing outputs, tables, topics and the feature CSV."""

import csv
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, explode, spark_partition_id

from candlewick import storage
from candlewick.queries.market_data import location
from candlewick.schemas import FEATURE_NAMES, FEATURE_ROW, LONG, make_schema
from candlewick.session import session_settings
from candlewick.sources import topics
from candlewick.sources.downloads import PackedDownload, PriceFolder, read_bars
from candlewick.sources.feature_dataset import read_feature_csv, write_feature_csv
from candlewick.sources.outputs import VersionedOutput, save_table
from candlewick.sources.tables import AppendTable, LiveTable, small_table
from tests import market

ID_SCHEMA = make_schema(id=LONG)


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    download_dir = tmp_path_factory.mktemp("download") / "my prices"
    market.write_files(download_dir, market.make_edge_case_tables()["price_files"])
    return PriceFolder(spark, str(download_dir))


def test_large_packed_file_is_parsed_by_multiple_tasks(
    spark, tmp_path, eager_splitting
):
    large_csv = "Volume\n" + "\n".join(map(str, range(40_001)))
    price_files = [
        {"path": "LONG.csv", "content": large_csv},
        {"path": "A.csv", "content": "Volume\n-1"},
    ]
    source_path = location(
        market.write_folder(tmp_path, price_files=price_files), "price_files"
    )
    bars_df = read_bars(PackedDownload(spark, source_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        parsed_rows = bars_df.select(
            "volume", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.volume for row in parsed_rows) == list(range(-1, 40_001))
    assert len({row.task for row in parsed_rows if row.volume >= 0}) > 1


def test_read_bars_can_limit_to_largest_files(folder):
    assert read_bars(folder, largest=1).select("ticker").distinct().collect() == [
        ("[x]{y}.csv",)
    ]


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    for name in ("_A %20.csv", "B.csv", "copy_C.csv"):
        (tmp_path / name).write_text("Date\n2020-01-02\n")
    folder = PriceFolder(spark, str(tmp_path))
    assert sorted(row.ticker for row in read_bars(folder).collect()) == [
        "B",
        "_A %20",
        "copy_C",
    ]
    assert ("_A %20.csv", 16) in folder.files().collect()


def test_parses_quoted_csv_fields(spark, tmp_path):
    (tmp_path / "A.csv").write_text(
        '"Date",Note,Open\n"a""b","x,y",1\nc,"two\n8,9,10",2\nd,5" disk,3\n'
    )

    def read_rows(**options):
        bars_df = read_bars(PriceFolder(spark, str(tmp_path), **options))
        return sorted(bars_df.select("date", "open").dropna(how="all").collect())

    assert read_rows() == read_rows(split_above=0) == [('a"b', 1), ("c", 2), ("d", 3)]


def test_block_reads_match_whole_file_reads(spark, tmp_path, eager_splitting):
    # Generate synthetic CSV data with a random mix of well-formed, stray and unclosed quotes.
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "b c",
        ',"x\n\ny",',
    ]
    for index, size in enumerate([4000, *range(1, 40)]):
        (tmp_path / f"T{index}.csv").write_bytes(
            "".join(rng.choices(tokens, k=size)).encode()
        )
    (tmp_path / "LONG.csv").write_text(
        '"Da\nte"\n1,"' + "text\n" * 400 + '",2\n3,"open\n4\n'
    )

    def read_lines(**options):
        chunks_df = PriceFolder(spark, str(tmp_path), **options).pieces()
        return sorted(chunks_df.select("path", "header", explode("lines")).collect())

    whole_file_lines = read_lines()
    assert sum("\n" in line for _, _, line in whole_file_lines) > 100
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert read_lines(split_above=0) == whole_file_lines


def test_feature_csv_is_sorted_and_round_trips(spark, tmp_path):
    rng = random.Random(2)
    tickers = [*market.EDGE_CASE_TICKERS, "a\nb", "a\r\nb", "\r"]
    tickers += ["back\\slash", '"', '""', "null", "#", "\t"]
    records = [
        market.make_feature_row(0, t, market.day(day), rng)
        for day in (2, 1)
        for t in tickers
    ]
    records[0] |= {"adj_close": 5e-324, "volume": 1.7976931348623157e308}
    features_df = market.table(spark, records, FEATURE_ROW)
    write_feature_csv(features_df, str(tmp_path / "csv"))
    reloaded_df = read_feature_csv(spark, str(tmp_path / "csv"))
    assert sorted(reloaded_df.collect()) == sorted(features_df.collect())
    written_keys = []
    for part_file in sorted((tmp_path / "csv").glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header == list(FEATURE_NAMES.values())
        written_keys += [(line[3], line[0]) for line in lines]
    assert written_keys == sorted((row["ticker"], str(row["date"])) for row in records)


def test_output_is_replaced_only_on_successful_rerun(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not part of the output")
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    save_table(spark.range(3), str(tmp_path), "rows")
    save_table(spark.range(5, 7), str(tmp_path), "rows")
    with pytest.raises(ZeroDivisionError), output.replace() as version:
        version.write("rows", spark.range(9))
        raise ZeroDivisionError
    assert collect_sorted_ids(output.current().read("rows")) == [5, 6]
    assert unrelated_file.exists()


def test_output_prunes_only_its_own_versions(spark, tmp_path):
    for output in [
        VersionedOutput(spark, str(tmp_path)),
        *[VersionedOutput(spark, str(tmp_path), keep=2)] * 4,
    ]:
        with output.replace():
            pass
    assert [version.number for version in output.versions()] == [1, 4, 5]


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), ID_SCHEMA)
    assert table.read().isEmpty()
    table.append(spark.range(2), "first")
    table.append(spark.range(2), "first")
    failing_df = spark.range(8).filter(assert_true(col("id") < 7, "lost task").isNull())
    with pytest.raises(Exception, match="lost task"):
        table.append(failing_df, "second")
    table.append(spark.range(5, 6), "second")
    assert collect_sorted_ids(table.read()) == [0, 1, 5]


@pytest.mark.parametrize("delivery", ["", "_fix", ".fix", "../fix", "2021/01"])
def test_append_rejects_batch_names_that_would_lose_data(spark, tmp_path, delivery):
    table = AppendTable(spark, str(tmp_path / "table"), ID_SCHEMA)
    with pytest.raises(ValueError, match="delivery"):
        table.append(spark.range(2), delivery)
    assert not any(tmp_path.iterdir())


def test_live_table_replaces_rows_by_key_and_compacts_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(LiveTable, "_MAX_CHANGES", 2)
    monkeypatch.setattr(LiveTable, "_SPARE_VERSIONS", 2)
    table = LiveTable(spark, str(tmp_path), make_schema(id=LONG, value=LONG), ["id"])

    def make_df(*pairs):
        return small_table(spark, pairs, table.schema)

    table.seed(make_df((1, 0), (1, 0), (2, 0), (3, 0)))
    seed_files = set(table.read().inputFiles())
    table.update(0, make_df((2, 1), (4, 1)))
    table.update(1, make_df((4, 2), (4, 3)), keys=make_df((3, 0), (4, 0)))
    expected = [(1, 0), (1, 0), (2, 1), (4, 2), (4, 3)]
    assert sorted(LiveTable.at(spark, str(tmp_path)).read().collect()) == expected
    assert seed_files < set(table.read().inputFiles())
    table.update(2, make_df((1, 4)))
    assert all("/v000000003-" in file for file in table.read().inputFiles())
    table.update(3, make_df())
    assert sorted(table.read().collect()) == [(1, 4), *expected[2:]]
    assert len(list(tmp_path.glob("v*"))) == 4


def test_replayed_batch_starts_from_same_live_table_state(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), ID_SCHEMA)
    for batch_id in (0, 1, 1):
        table.save(
            batch_id, table.before(batch_id).union(spark.range(batch_id, batch_id + 1))
        )
    assert collect_sorted_ids(table.read()) == [0, 1]
    for out_of_sequence_id in (0, 7):
        with pytest.raises(RuntimeError, match="checkpoint"):
            table.before(out_of_sequence_id)


def test_kafka_records_preserve_partition_order_and_are_keyed_by_ticker(spark):
    topic = topics.open_topic(spark, "kafka://a:9092,b:9092/features?minPartitions=9")
    assert topic.name == "features"
    assert topic.connection == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "minPartitions": "9",
    }
    values_df = spark.sql("VALUES (0, 5L, X'C5BD'), (0, 6L, NULL), (1, 5L, X'7B7D')")
    records_df = values_df.toDF("partition", "offset", "value")
    first, second, other = topics.from_kafka_records(records_df).collect()
    assert first.seq < second.seq and other.seq not in (first.seq, second.seq)
    assert (first.payload, second.payload) == ("Ž", None)
    sent_record = topics.to_kafka_records(
        spark.sql("SELECT 7L seq, 'A' key, '{}' payload")
    ).first()
    assert sent_record == ("A", "{}", [("source_seq", b"7")])


def test_results_preserve_partitioning_and_are_deduplicated_by_source_seq(
    spark, tmp_path
):
    results_df = spark.range(8, numPartitions=4).selectExpr(
        "id AS seq", "'A' key", "'{}' payload"
    )
    sent_df = topics.to_kafka_records(results_df, are_answers=True)
    assert sent_df.select(spark_partition_id()).distinct().count() == 4
    topic = topics.open_result_topic(spark, f"records:{tmp_path}")
    records = [
        market.make_kafka_record(0, offset, "{}", seq)
        for offset, seq in enumerate([9, 7, 9])
    ]
    topic.table.append(market.table(spark, records, topics.KAFKA_RECORD), "all")
    assert sorted(topic.read().collect()) == [(7, "{}"), (9, "{}")]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    scratch_dir = storage.scratch_folder(spark, "trial")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_dir.startswith(f"{checkpoint_dir}/trial-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(mock_spark, "trial")
