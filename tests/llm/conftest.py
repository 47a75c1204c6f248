import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import get_physical_plan


@pytest.fixture(scope="session")
def tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def native_steps(monkeypatch):
    """Fail the test if any Parquet write's plan contains a Python UDF, Cartesian product or nested loop join."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not re.search(
            "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
            get_physical_plan(writer._df),
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
