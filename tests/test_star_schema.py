import pytest
from pyspark.sql.functions import raise_error

from tests.builders import count_by, make_transactions_df, make_txn
from tests.compare import assert_matches_sql
from tillstream.jobs.expected_sql import FACTS_WITHOUT_KEYS_SQL
from tillstream.jobs.star_schema import DIMENSIONS, StarSchema, load_star_schema


def test_facts_match_reference_sql_and_surrogate_keys_are_one_to_one(spark, odd_tables):
    facts_df = load_star_schema(spark, odd_tables)
    assert_matches_sql(
        facts_df.drop(*(f"{name}_key" for name in DIMENSIONS)),
        FACTS_WITHOUT_KEYS_SQL,
        odd_tables,
    )
    for name, natural_key in DIMENSIONS.items():
        members = count_by(facts_df, f"{name}_key", *natural_key)
        assert len({member[0] for member in members} - {None}) == len(members)
        assert len({member[1:] for member in members}) == len(members)


def test_load_is_atomic_and_idempotent_with_stable_surrogate_keys(spark, tmp_path):
    star_schema = StarSchema(spark, str(tmp_path))
    incremental_df = make_transactions_df(spark, [make_txn(user_id="0"), make_txn()])
    star_schema.load(make_transactions_df(spark, [make_txn()]), 1)
    with pytest.raises(Exception, match="made-up failure"):
        star_schema.load(
            incremental_df.withColumn(
                "amount", raise_error("made-up failure").cast("string")
            ),
            2,
        )
    assert [
        star_schema.load(incremental_df, 2),
        star_schema.load(incremental_df, 2),
    ] == [True, False]
    assert count_by(star_schema.joined(), "user_id", "card_key") == {
        ("1", 1): 2,
        ("0", 2): 1,
    }
