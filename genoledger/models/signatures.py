"""Learn each lineage's marker substitutions, and use them to classify genomes and deconvolve mixed samples."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions import kernels
from genoledger.models.holdout import is_held_out
from genoledger.operators.ordering import with_row_number
from genoledger.operators.spreading import with_join_hint, repartition_for_fanout
from genoledger.storage.workspace import checkpoint
from genoledger.variants.mutations import count_carriers

_RUN_SAMPLE_KEY = ["run_id", "sample_id"]


class LineageSignatures:
    """The markers of each lineage: substitutions present in more than half of its ``labelled`` genomes.

    Markers shared by the same lineages form a *branch* of the phylogenetic tree. Evidence is aggregated per branch
    before the join to lineages, so widely shared markers do not each fan out to every lineage. The model is a few
    tables and is applied with joins. Each sample is then collected into one row, where all its lineages are scored.
    """

    def __init__(self, labelled: DataFrame):
        consensus = count_carriers(labelled).filter("2 * carriers > samples")
        lineages = checkpoint(
            consensus.groupBy("lineage", "samples").agg(
                F.count("mutation").alias("markers")
            )
        )
        # Ties are broken in favour of the more common lineage, so it gets the higher rank.
        self._lineages = with_row_number(lineages, ["samples", "lineage"], "rank")
        branches = checkpoint(
            consensus.filter("mutation IS NOT NULL")
            .join(self._lineages, ["lineage", "samples"])
            .groupBy("mutation")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(int(rank) AS rank, int(markers) AS markers))) AS lineages"
                )
            )
            .groupBy("lineages")
            .agg(F.collect_list("mutation").alias("mutations"))
            .withColumn("branch", F.monotonically_increasing_id())
        )
        num_markers, num_memberships = branches.selectExpr(
            "sum(size(mutations))", "sum(size(lineages))"
        ).first()
        indexed_markers = branches.selectExpr(
            "branch", "posexplode(mutations) AS (place, mutation)"
        )
        self._markers = with_join_hint(indexed_markers, num_markers or 0)
        self._owners = with_join_hint(
            branches.select("branch", "lineages.rank", "lineages.markers"),
            num_memberships or 0,
        )
        self._names = with_join_hint(
            self._lineages.filter("markers > 0").select("rank", "lineage", "markers"),
            num_memberships or 0,
        )

    def predict(self, genomes: DataFrame) -> DataFrame:
        """Add ``predicted``: the lineage whose markers best match the genome, defaulting to the most common one."""

        @F.arrow_udf("bigint")
        def find_best_rank(samples: pa.Array) -> pa.Array:
            return kernels.find_best_lineages(samples)

        observed = genomes.selectExpr("sample_id", "explode(items) AS mutation").join(
            self._markers, "mutation"
        )
        evidence = observed.groupBy("sample_id", "branch").agg(
            F.count("*").alias("seen"), F.lit(1.0).alias("share")
        )
        best_matches = self._by_sample(evidence, ["sample_id"]).withColumn(
            "rank", find_best_rank("branches")
        )
        predictions = (
            best_matches.join(self._names, "rank", "left")
            .selectExpr("sample_id", "lineage AS predicted")
            .hint("merge")
        )
        most_common = self._lineages.agg(
            F.expr("max(struct(samples, lineage)).lineage")
        ).scalar()
        return genomes.join(predictions, "sample_id", "left").withColumn(
            "predicted", F.coalesce("predicted", most_common)
        )

    def mixtures(
        self, calls: DataFrame, min_markers: int = 3, min_minor_share: float = 0.1
    ) -> DataFrame:
        """Estimate each lineage's proportion of reads from variant frequencies, per run and sample with calls.

        The unexplained remainder gets a row with a null lineage, so a sample's proportions sum to 1. This is the only
        row if no lineage has at least ``min_markers`` markers observed (or all of them, if it has fewer). Uncalled
        markers do not lower a proportion, as they may only lack coverage. A sample is flagged as a possible
        ``coinfection`` if at least two lineages each reach ``min_minor_share``.
        """
        calls = calls.filter("contains(file_name, '_')")
        # Count distinct markers with 64-bit bitmaps. Unlike collecting a set, this avoids sorting the calls.
        marker_count = F.expr("bit_count(bit_or(shiftleft(1L, place & 63))) AS seen")
        partial_evidence = (
            calls.filter("snp LIKE '_>_' AND percent > 0")
            .withColumn("mutation", F.expr("replace(snp, '>', base_pos)"))
            .join(self._markers, "mutation")
            .groupBy(*_RUN_SAMPLE_KEY, "branch", F.shiftright("place", 6))
            .agg(
                marker_count,
                F.expr("sum(least(percent, 100)) AS percent"),
                F.count("*").alias("calls"),
            )
        )
        evidence = (
            repartition_for_fanout(partial_evidence, *_RUN_SAMPLE_KEY)
            .groupBy(*_RUN_SAMPLE_KEY, "branch")
            .agg(
                F.sum("seen").alias("seen"),
                F.expr("sum(percent) / sum(calls) / 100 AS share"),
            )
        )
        fitted = self._taken_apart(evidence, min_markers, min_minor_share)
        residual_sql = """named_struct(
            'rank', NULL, 'proportion', aggregate(parts, 1D, (rest, part) -> rest - part.proportion),
            'markers_seen', NULL)"""
        return (
            calls.select(*_RUN_SAMPLE_KEY)
            .distinct()
            .join(fitted.hint("merge"), _RUN_SAMPLE_KEY, "left")
            .withColumn("parts", F.coalesce("parts", F.array()))
            .selectExpr(
                *_RUN_SAMPLE_KEY,
                f"inline(filter(concat(parts, array({residual_sql})), part -> part.proportion > 1e-9))",
                f"size(filter(parts, part -> part.proportion >= {min_minor_share})) > 1 AS coinfection",
            )
            .join(self._names, "rank", "left")
            .select(
                *_RUN_SAMPLE_KEY,
                "lineage",
                "proportion",
                "markers_seen",
                "markers",
                "coinfection",
            )
        )

    def _by_sample(self, evidence: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Collect the observed ``branches`` per key, each with the ranks and marker counts of its lineages."""
        branches = F.collect_list(F.struct("seen", "share", "rank", "markers")).alias(
            "branches"
        )
        return (
            repartition_for_fanout(evidence, *keys)
            .join(self._owners, "branch")
            .groupBy(*keys)
            .agg(branches)
        )

    def _taken_apart(
        self, evidence: DataFrame, min_markers: int, min_minor_share: float
    ) -> DataFrame:
        """Deconvolve each sample that has markers into lineage ``parts``. A sample with too few markers gets none."""

        @F.arrow_udf(
            "array<struct<rank: bigint, proportion: double, markers_seen: bigint>>"
        )
        def unmix(samples: pa.Array) -> pa.Array:
            return kernels.unmix_samples(samples, min_markers, min_minor_share)

        return self._by_sample(evidence, _RUN_SAMPLE_KEY).select(
            *_RUN_SAMPLE_KEY, unmix("branches").alias("parts")
        )


def classify_genomes(genomes: DataFrame, lineages: DataFrame) -> DataFrame:
    """Return each genome's assigned lineage, if any, and predicted lineage. Training excludes held-out genomes."""
    joined = genomes.join(lineages.hint("merge"), "sample_id", "left")
    labelled = checkpoint(joined.withColumn("held_out", is_held_out()))
    signatures = LineageSignatures(
        labelled.filter("lineage IS NOT NULL AND NOT held_out")
    )
    return signatures.predict(labelled).select(
        "sample_id", "lineage", "held_out", "predicted"
    )
