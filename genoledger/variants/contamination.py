"""Detect cross-contamination by matching minor variants to the consensus of other samples in the same folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.ids import core_id
from genoledger.operators.crowded_joins import JoinFunction, choose_join_strategy
from genoledger.samples import collect_variants_where
from genoledger.schema import BLANK_CONTROL, FOLDER_KEY, RESULT_KEY
from genoledger.storage.workspace import checkpoint

_JOIN_KEYS = [*FOLDER_KEY, "variant"]


def detect_contamination(
    calls: DataFrame, min_leaked: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Find donor-recipient pairs in each folder where enough donor markers appear as minor calls in the recipient.

    A marker is a variant that is consensus in the donor but not in the recipient. Samples with identical variant sets
    in a folder are deduplicated into one *profile*. Candidate pairs are generated by joining only on each donor's
    rarest markers, at least one of which must appear in any qualifying pair. Skewed folders use a tiled join.
    """
    samples = checkpoint(
        calls.groupBy(*RESULT_KEY)
        .agg(
            F.sort_array(collect_variants_where("consensus")).alias("fixed"),
            collect_variants_where("NOT consensus").alias("minor"),
        )
        .withColumn("minor", F.sort_array(F.array_except("minor", "fixed")))
        .withColumn(
            "profile",
            F.unhex(F.sha2(F.to_json(F.struct(*FOLDER_KEY, "fixed", "minor")), 256)),
        )
    )
    join_fn = choose_join_strategy(samples.select(*FOLDER_KEY))
    profiles = samples.drop("raw_id").distinct()
    donors = profiles.filter(f"size(fixed) >= {min_leaked}").selectExpr(
        *FOLDER_KEY, "profile AS giver", "fixed AS offered"
    )
    recipients = profiles.filter(f"size(minor) >= {min_leaked}").withColumnRenamed(
        "profile", "taker"
    )
    minor_variants = recipients.selectExpr(
        *FOLDER_KEY, "taker", "explode(minor) AS variant"
    )
    matches = (
        join_fn(
            _select_rarest_markers(donors, recipients, min_leaked, min_share, join_fn),
            minor_variants,
            _JOIN_KEYS,
            "inner",
        )
        .select("giver", "taker")
        .distinct()
        .join(donors, "giver")
        .join(recipients.drop(*FOLDER_KEY), "taker")
        .selectExpr(
            *FOLDER_KEY,
            "giver",
            "taker",
            "bigint(size(array_except(offered, fixed))) AS markers",
            "bigint(size(array_intersect(offered, minor))) AS leaked",
        )
        .filter(f"leaked >= {min_leaked} AND leaked >= {min_share} * markers")
    )
    for profile_col, role in (("giver", "donor"), ("taker", "recipient")):
        matches = join_fn(
            matches,
            samples.select("profile", "raw_id").toDF(profile_col, role),
            [profile_col],
            "inner",
        )
    return matches.select(
        *FOLDER_KEY,
        "donor",
        "recipient",
        "markers",
        "leaked",
        F.expr("leaked / markers AS leaked_share"),
        core_id("recipient").eqNullSafe(BLANK_CONTROL).alias("into_control"),
    )


def _select_rarest_markers(
    donors: DataFrame,
    recipients: DataFrame,
    min_leaked: int,
    min_share: float,
    join_fn: JoinFunction,
) -> DataFrame:
    """Use prefix filtering to select the variants on which each donor is joined to candidate recipients.

    A donor variant that is not consensus in any other recipient is a marker for all of them, which gives a lower
    bound n on the required overlap. Of the donor's variants that appear as a minor call in any recipient, the n - 1
    most common can then be dropped without missing a match.
    """
    variant_counts = (
        recipients.selectExpr(
            *FOLDER_KEY,
            "size(minor) AS minors",
            "posexplode(concat(minor, fixed)) AS (place, variant)",
        )
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.expr("count_if(place < minors) AS as_minor"),
            F.expr("count_if(place >= minors) AS as_fixed"),
        )
    )
    recipient_flags = recipients.selectExpr("taker AS giver", "1 AS itself")
    donor_variants = (
        donors.join(recipient_flags, "giver", "left")
        .withColumn("variant", F.explode("offered"))
        .drop("offered")
    )
    min_overlap_expr = f"greatest({min_leaked}, ceil({min_share} * count_if(coalesce(as_fixed, 0) <= coalesce(itself, 0))))"
    rarest_first_expr = "sort_array(collect_list(struct(as_minor, variant)) FILTER (WHERE as_minor > 0)).variant"
    return (
        join_fn(donor_variants, variant_counts, _JOIN_KEYS, "left")
        .groupBy(*FOLDER_KEY, "giver")
        .agg(
            F.expr(f"int({min_overlap_expr}) AS fewest"),
            F.expr(f"{rarest_first_expr} AS traced"),
        )
        .selectExpr(
            *FOLDER_KEY,
            "giver",
            "explode(slice(traced, 1, greatest(size(traced) - fewest + 1, 0))) AS variant",
        )
    )
