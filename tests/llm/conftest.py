import re

import pandas as pd
import pytest

from rankcast.sources.tables import create_small_dataframe


@pytest.fixture(scope="session")
def documents(data_dir):
    return pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id")


@pytest.fixture(scope="session")
def as_docs(spark):
    """Return a function that builds a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: create_small_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    )


@pytest.fixture
def python_steps(executed_plans):
    """Return a function that lists the Python operators in all plans the test has executed so far."""
    return lambda: re.findall("EvalPython|InArrow|InPandas", "".join(executed_plans()))
