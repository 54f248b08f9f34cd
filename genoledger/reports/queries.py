"""Queries that build reports and their intermediate stages from the archive in a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.defaults import AS_OF, REPORTED_RUN
from genoledger.reports.corrections import reissue_corrected_reports
from genoledger.sources.tables import LabTables
from genoledger.storage.report_csv import report_file_name
from genoledger.storage.workspace import make_output_path
