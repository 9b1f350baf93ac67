"""A folder of small tables that tests fill."""

from __future__ import annotations

import pytest

from geofuse.llm.frames import share_package


@pytest.fixture(autouse=True, scope="session")
def package_on_workers(spark):
    share_package(spark)


@pytest.fixture
def documents(spark):
    """Made-up documents from (doc_id, text) pairs, with a column whose name clashes with results."""

    def made(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string")

    return made
