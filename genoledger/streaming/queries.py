"""Queries that replay a directory of tables through each streaming job, restarting it between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.sources.tables import LabTables
from genoledger.storage.workspace import make_output_path
from genoledger.streaming.calls import (
    CurrentLineage,
    DailyCallQuality,
    LineageCladeMatch,
    VariantCellLoad,
)
from genoledger.streaming.files import CopySessions, FolderReadiness
