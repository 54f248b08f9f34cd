"""Record data quality findings about unusable input for later review."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.storage.parts import MultipartTable
from genoledger.storage.workspace import measured

log = logging.getLogger(__name__)


def record_findings(findings: DataFrame, path: str, label: str = "latest") -> int:
    """Append ``findings`` to the table at ``path``, log a warning if there are any, and return their count."""
    observed_findings, get_metrics = measured(findings, F.count("*"))
    part = MultipartTable(findings.sparkSession, path, findings.schema).append(
        observed_findings, label
    )
    (count,) = get_metrics()
    if count:
        log.warning("%d findings need attention, see %s", count, part.path)
    return count
