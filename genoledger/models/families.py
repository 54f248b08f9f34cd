"""Cluster genomes into families using only their substitutions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.storage.workspace import background, checkpoint

# CountVectorizer requires a limit. The viral genome's length keeps the number of substitutions far below this one.
_MAX_VOCAB_SIZE = 2**31 - 1


def cluster_mutation_profiles(
    genomes: DataFrame, num_clusters: int = 8, num_runs: int = 4
) -> DataFrame:
    """Assign each genome a ``profile_group`` using the lowest-cost of several k-means runs over all substitutions.

    Rare substitutions are kept, since a small new family has no others. Identical genomes form one weighted point.
    """
    genomes = checkpoint(genomes)
    output_cols = ["sample_id", F.size("items").alias("substitutions")]
    vectorizer = CountVectorizer(
        inputCol="items", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    ).fit(genomes)
    if not vectorizer.vocabulary:
        return genomes.select(*output_cols, F.lit(0).alias("profile_group"))

    vectors = vectorizer.transform(genomes)
    weighted_vectors = checkpoint(vectors.groupBy("features").count())
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, weightCol="count", predictionCol="profile_group"
        )
        for seed in range(num_runs)
    )
    with background(genomes.sparkSession) as submit:
        futures = [submit(estimator.fit, weighted_vectors) for estimator in estimators]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).select(*output_cols, "profile_group")
