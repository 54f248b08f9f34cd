"""Normalise sample ids and format load timestamps and report file names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from genoledger.functions.literals import string_literals_sql
from genoledger.schema import REFERENCE_GENOME_IDS


def core_id(raw_id: str = "raw_id", extension: str = "") -> Column:
    """Strip the plate position and lane from a raw tool id: ``S2_CD_34_L001`` becomes ``CD_34``.

    Returns null if the id has no ``_``. Pass ``extension`` when the column holds the id followed by a file extension.
    """
    first_sep = f"instr({raw_id}, '_')"
    last_sep = f"length({raw_id}) - length(substring_index({raw_id}, '_', -1))"
    end = f"IF({last_sep} > {first_sep}, {last_sep} - 1, length({raw_id}) - {len(extension)})"
    return F.expr(
        f"CASE WHEN contains({raw_id}, '_') THEN substring({raw_id}, {first_sep} + 1, {end} - {first_sep}) END"
    )


def sheet_id(given_id: str = "sample_id") -> Column:
    """Normalise a manually entered id by removing every character outside ``A-Za-z0-9_``."""
    return F.expr(f"regexp_replace({given_id}, '[^A-Za-z0-9_]+', '')")


def sample_key(sample_id: Column) -> Column:
    """Return a deterministic hash key for a sample id, or null if the id is null.

    A record's id is its sorted ``SAMPLE_ID`` cells joined by commas. Only the text before the first comma is hashed, so
    the minimum of those cells has the same key as the full id.
    """
    return F.when(
        sample_id.isNotNull(), F.xxhash64(F.substring_index(sample_id, ",", 1))
    )


def variant_file_id(file_name: str = "file_name") -> Column:
    """Extract the raw id from a variant file name by removing the ``.snp`` extension."""
    return F.expr(f"left({file_name}, length({file_name}) - length('.snp'))")


def is_sample_id(raw_id: str = "raw_id") -> Column:
    """Return whether a raw id from caller output is non-null and not a reference genome id."""
    return F.expr(
        f"{raw_id} IS NOT NULL AND {raw_id} NOT IN ({string_literals_sql(REFERENCE_GENOME_IDS)})"
    )


def format_load_timestamp(loaded_at: dt.datetime) -> str:
    """The load time as the store keeps it, a text that sorts by time: ``20220601, 09:05:03``."""
    return f"{loaded_at:%Y%m%d, %H:%M:%S}"


def report_name_template(report_date: dt.date) -> str:
    """Return the report file name with a ``%s`` placeholder for the run id."""
    return f"PRELIMINARY_REPORT_{report_date:%Y%m%d}_%s.csv"
