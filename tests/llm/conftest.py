"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.builders import create_df


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Return the sample document texts, keyed by document ID."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from (id, text) pairs and optional extra column names."""

    def build_documents(rows, *extra_columns: str) -> DataFrame:
        df = create_df(spark, list(rows), "doc_id long, text string")
        return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))

    return build_documents


@pytest.fixture
def small_batches(settings) -> None:
    """Reduce the Arrow batch size so that groups span multiple batches."""
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
