"""Select a holdout set for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return true for about 3/16 of samples. The split depends only on the sample id, so it is stable across runs."""
    return F.md5("sample_id").rlike("^[012]")
