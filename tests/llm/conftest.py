from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Use three shuffle partitions to expose most partitioning bugs while keeping jobs fast."""
    settings({"spark.sql.shuffle.partitions": "3"})
