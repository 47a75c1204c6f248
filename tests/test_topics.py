import json

import pytest
from pyspark.sql.functions import collect_list, sort_array

from tests.builders import make_df, count_by, make_transactions_df, make_txn
from tillstream.jobs.publish import (
    DeliveryError,
    build_export_payloads,
    publish_exports,
    publish_table,
)
from tillstream.operators.codec import decode_json
from tillstream.schema import MESSAGE_COLUMNS, UNDERSCORE
from tillstream.sources.files import read_headers
from tillstream.sources.tables import LINE_SCHEMA
from tillstream.sources.topics import (
    LATEST,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)


def test_open_topic_parses_topic_and_options_from_uri():
    topic = open_topic("kafka://a:9092,b:9092/sales?min_partitions=64")
    assert topic == KafkaTopic("a:9092,b:9092", "sales", min_partitions=64)
    assert open_topic("hdfs:///topics/sales") == FolderTopic("hdfs:///topics/sales")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_client_options_are_passed_to_kafka_and_hidden_from_repr():
    # The password is a dummy test value.
    topic = open_topic(
        "kafka://a:9092/sales?kafka.group.id=audit&kafka.acks=1&kafka.ssl.key.password=open%20sesame"
    )
    options = {
        "kafka.group.id": "audit",
        "kafka.acks": "1",
        "kafka.ssl.key.password": "open sesame",
    }
    assert (
        options.items() <= topic.read_options().items()
        and options.items() <= topic.write_options().items()
    )
    assert "sesame" not in repr(topic)


def test_batches_are_bounded_by_default():
    assert "maxOffsetsPerTrigger" in KafkaTopic("a:9092", "sales").read_options()
    assert FolderTopic("sales").max_bytes_per_batch


def test_kafka_options_include_starting_offsets_data_loss_policy_and_limits():
    topic = KafkaTopic("broker:9092", "sales", max_messages_per_batch=500)
    assert topic.read_options(LATEST, tolerate_loss=True) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sales",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.read_options()["failOnDataLoss"] == "true"
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "sales",
        "kafka.acks": "all",
    }
    with pytest.raises(ValueError):
        topic.read_options("yesterday")


def test_messages_round_trip_through_kafka_records(spark):
    lines_df = make_df(spark, [(1, 1, "a"), (1, 2, "x")], LINE_SCHEMA)
    sent_df = to_kafka_records(build_export_payloads(lines_df, read_headers(lines_df)))
    assert sent_df.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    received_df = sent_df.selectExpr(
        "*", "NULL AS key", "3 AS partition", "9L AS offset", "now() AS timestamp"
    )
    messages_df = from_kafka_records(received_df)
    assert messages_df.columns == list(MESSAGE_COLUMNS)
    assert count_by(messages_df, "msg_partition", "msg_offset", "msg_value") == {
        (3, 9, b'{"a":"x"}'): 1
    }


def test_each_export_is_published_using_its_own_header(spark, rig):
    lines = [
        (1, 1, "a,b,c"),
        (1, 2, "1,"),
        (1, 3, ""),
        (2, 1, "c,a"),
        (2, 2, '"x,y",é'),
        (3, 2, "no,header"),
    ]
    publish_exports(make_df(spark, lines, LINE_SCHEMA), rig.topic)
    messages = rig.topic.read(spark).collect()
    assert [message.msg_key for message in messages] == [None, None]
    payloads = sorted((json.loads(message.msg_value) for message in messages), key=len)
    assert payloads == [{"c": "x,y", "a": "é"}, {"a": "1", "b": "", "c": None}]


def test_offsets_are_contiguous_across_publishes(spark, rig):
    df = make_transactions_df(spark, [make_txn()] * 6).repartition(2)
    assert publish_table(df, rig.topic, UNDERSCORE) == (6, 0)
    publish_table(df, rig.topic, UNDERSCORE)
    partitions = (
        rig.topic.read(spark)
        .groupBy("msg_partition")
        .agg(sort_array(collect_list("msg_offset")))
        .collect()
    )
    assert sum(len(offsets) for _, offsets in partitions) == 12
    assert all(offsets == list(range(len(offsets))) for _, offsets in partitions)


def test_failed_publish_raises_delivery_error(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(DeliveryError):
        publish_table(
            make_transactions_df(spark, [make_txn()]),
            FolderTopic(str(tmp_path / "file/topic")),
            UNDERSCORE,
        )


def test_oversized_messages_are_dead_lettered_and_others_delivered(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), max_message_bytes=1000)
    dead_letter_dir = str(tmp_path / "undelivered")
    df = make_transactions_df(
        spark, [make_txn(user_id="small"), make_txn(user_id="large", errors="x" * 1000)]
    )
    with pytest.raises(DeliveryError, match="1 messages sent, 1 messages failed"):
        publish_table(df, topic, UNDERSCORE, dead_letter_dir)
    assert count_by(decode_json(topic.read(spark)), "user_id") == {"small": 1}
    assert count_by(decode_json(spark.read.parquet(dead_letter_dir)), "user_id") == {
        "large": 1
    }
