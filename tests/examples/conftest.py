"""Fixture for running a named query on inline test rows."""

import pytest

from stormledger.catalog import QUERIES
from tests.rows import write_input_tables


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query, given its name and the rows of each input table."""
    return lambda name, **tables: QUERIES[name](
        spark, write_input_tables(tmp_path_factory.mktemp("example"), **tables)
    )
