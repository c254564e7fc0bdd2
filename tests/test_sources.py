"""Tests for the Kafka adapter (using simulated connector rows), per-topic directories and shared directory lookup."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from lanewise.session import get_shared_dir
from lanewise.sources import jsonl, kafka
from tests.support import NOON, collect_multiset, make_df, collect_rows


def test_kafka_reader_subscribes_to_topics_from_earliest_offset():
    assert kafka.reader_options(
        "broker:9092", ["b", "a", "b"], {"maxOffsetsPerTrigger": "9"}
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }


def test_converts_connector_rows_to_broker_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    df = make_df(
        spark,
        schema,
        [(None, "é".encode(), "t", 0, 7, NOON), (b"k", None, "t", 1, 7, NOON)],
    )
    assert collect_rows(kafka.as_records(df)) == [
        (7, "t", NOON, None, "é"),
        (2**48 + 7, "t", NOON, "k", None),
    ]


@pytest.mark.parametrize("topics", [3, 300])
def test_write_topics_uses_concurrent_writers_without_data_loss(
    spark, tmp_path, monkeypatch, topics
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_text = DataFrameWriter.text
    writer_limits = []

    def spy_text(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", spy_text)
    expected = [(f"t-{n % topics}", f"e-{n}") for n in range(900)]
    lines = [(topic, f'{{"event_id": "{event_id}"}}') for topic, event_id in expected]
    jsonl.write_topics(
        make_df(spark, "topic string, value string", lines).coalesce(1), str(tmp_path)
    )
    assert min(writer_limits) >= 3
    assert spark.conf.get(conf_key, None) is None
    assert collect_multiset(
        jsonl.read_published(spark, str(tmp_path)), "topic", "event_id"
    ) == Counter(expected)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_on_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_dir_on_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
