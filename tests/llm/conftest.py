import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan


@pytest.fixture
def built_ins_only(monkeypatch):
    """Fail the test if a staged write uses Python UDFs. Call it to check a result's plan too."""

    def assert_no_python_udfs(df):
        assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(df))
        return df

    def checked_write(writer, *args, original_write=DataFrameWriter.parquet, **options):
        assert_no_python_udfs(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    return assert_no_python_udfs
