"""Inspect a job's physical plans to find which columns are shuffled."""

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_shuffle_columns(build_df: Callable[[], DataFrame]) -> list[set[str]]:
    """Return the input columns of each planned shuffle in the DataFrames `build_df` writes to Parquet or returns."""
    dfs, original_write = [], DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        dfs.append(build_df())
    with redirect_stdout(StringIO()) as plans:
        for df in dfs:
            df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", plans.getvalue(), re.M
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
