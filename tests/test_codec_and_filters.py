import json
from collections import Counter

import pytest

from tests.builders import (
    make_df,
    make_payload,
    count_by,
    make_transactions_df,
    make_txn,
)
from tests.odd_tables import make_edge_case_transactions
from tillstream.operators import codec, filters
from tillstream.operators.filters import Period
from tillstream.quality.key_drift import key_usage
from tillstream.schema import DIALECTS, FIELDS, SPACED


def make_messages_df(spark, *payloads):
    return make_df(spark, [(value,) for value in payloads], "msg_value binary")


@pytest.mark.parametrize("dialect", DIALECTS.values(), ids=DIALECTS)
def test_json_round_trip_preserves_rows(spark, dialect):
    rows = make_edge_case_transactions(100, seed=5)
    encoded_df = codec.encode_json(make_transactions_df(spark, rows), dialect)
    assert count_by(codec.decode_json(encoded_df, dialect=dialect), *FIELDS) == Counter(
        tuple(r.values()) for r in rows
    )
    assert all(
        list(json.loads(row.msg_value)) == list(dialect.keys.values())
        for row in encoded_df.collect()
    )


def test_mismatched_dialect_decodes_only_shared_keys(spark):
    row = codec.decode_json(
        make_messages_df(spark, make_payload(dialect=SPACED))
    ).first()
    assert (row.is_readable, row.amount, row.merchant_name, row.is_fraud) == (
        True,
        "$10.00",
        None,
        None,
    )


def test_decode_json_requires_single_well_formed_object(spark):
    # The malformed payloads are synthetic test data.
    expected = {
        b' {"User": "1", "User": "2"}\n': (True, "2"),
        b'{"User": "1", "User": null}': (True, None),
        b'{"User": [1, {"a": true}]}': (True, '[1,{"a":true}]'),
        b'{"user": "1"}': (True, None),
        b'{"User": "1"},{"User": "2"}': (False, None),
        b'{"User": "1"}]}': (False, None),
        b'{"User": "1", "Card": NaN}': (False, None),
        b'{"User": "1",': (False, None),
        b'"text"': (False, None),
    }
    decoded_df = codec.decode_json(make_messages_df(spark, *expected), ["user_id"])
    assert {
        bytes(row.msg_value): (row.is_readable, row.user_id)
        for row in decoded_df.collect()
    } == expected


def test_decode_json_preserves_numeric_literal_format(spark):
    literals = ["12.50", "1e3", "-0", "-0.0E+01", "7", "[1.50,2]", '{"a":1.0e0}']
    expected = {f'{{"x": 1.10, "Amount": {text} }}'.encode(): text for text in literals}
    expected |= {
        b'{"Amount": "a\\":1.50,"}': 'a":1.50,',
        b'{"Amount": 01.5}': None,
        b'{"Amount": 1.}': None,
    }
    decoded_df = codec.decode_json(make_messages_df(spark, *expected), ["amount"])
    assert {
        bytes(row.msg_value): row.amount for row in decoded_df.collect()
    } == expected


def test_key_usage_counts_duplicate_key_once_using_last_value(spark):
    messages_df = make_messages_df(
        spark, b'{"Zip": "1", "x": null, "Zip": null, "x": 2}'
    ).selectExpr("*", "now() AS msg_ts")
    usage = count_by(
        key_usage(messages_df), "json_key", "messages", "null_values", "is_expected"
    )
    assert set(usage) == {("Zip", 1, 1, True), ("x", 1, 0, False)}


def test_word_prefilter_handles_unicode_escapes(spark):
    escaped = b'{"Is_Fraud?": "\\u0059\\u0065\\u0073"}'
    assert (
        make_messages_df(spark, make_payload(), make_payload(is_fraud="Yes"), escaped)
        .filter(codec.may_contain_word("Yes"))
        .count()
        == 2
    )


def test_decode_delimited_requires_at_least_fifteen_fields(spark):
    lines = [
        ",".join(map(str, range(num_fields))).encode() for num_fields in (14, 15, 17)
    ]
    assert count_by(
        codec.decode_delimited(make_messages_df(spark, None, *lines)),
        "user_id",
        "is_fraud",
    ) == {("0", "14"): 2}


@pytest.mark.parametrize(
    "keep, flags",
    [
        (filters.keep_legitimate, {"No"}),
        (lambda df: filters.keep_legitimate(df, keep_unlabelled=True), {"No", None}),
        (filters.drop_fraud, {"No", None, "", "no"}),
        (filters.keep_fraud, {"Yes"}),
    ],
)
def test_fraud_flag_filters_use_exact_match(spark, keep, flags):
    df = make_transactions_df(
        spark, [make_txn(is_fraud=flag) for flag in ("No", "Yes", None, "", "no")]
    )
    assert set(count_by(keep(df), "is_fraud")) == flags


@pytest.mark.parametrize(
    "period, kept",
    [
        (Period(), {("2022", "9"), ("2022", "09"), ("2022", "Sep"), ("x", "9")}),
        (Period(2022, 9), {("2022", "9"), ("2022", "09")}),
        (Period(month="9"), {("2022", "9"), ("x", "9")}),
        (Period(-1), {("-1", "9")}),
    ],
)
def test_period_filter_ignores_zero_padding_for_integers_but_not_strings(
    spark, period, kept
):
    periods = [
        ("2022", "9"),
        ("2022", "09"),
        ("2022", "Sep"),
        ("x", "9"),
        ("-1", "9"),
        (None, "9"),
    ]
    df = make_df(spark, periods, "txn_year string, txn_month string")
    assert set(count_by(filters.keep_period(df, period))) == kept
