"""Groups of accounts that divide their spending alike among the catalogue's categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import stored


def spending_mixes(raw_transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per account with purchases in catalogue categories: ``mix``, each category's share in the order of their names."""
    names = [row["category"] for row in catalogue.select("category").distinct().orderBy("category").collect()]
    spend = raw_transactions.where(F.col("account_id").isNotNull() & (F.col("amount") > 0) & F.col("category").isin(names))
    per = spend.groupBy("account_id").agg(F.sum("amount").alias("total"), *(
        F.coalesce(F.sum(F.when(F.col("category") == name, F.col("amount"))), F.lit(0)).alias(f"spend_{at}") for at, name in enumerate(names)))
    return per.select("account_id", F.array(*(F.col(f"spend_{at}").cast("double") / F.col("total").cast("double") for at in range(len(names)))).alias("mix"))


def segment_accounts(raw_transactions: DataFrame, catalogue: DataFrame, segments: int = 5, starts: int = 8) -> DataFrame:
    """Each account's segment, from 1 to ``segments``.

    k-means finds a local optimum, so it starts from several places and the
    division with the smallest error is kept.  Every account weighs the same.
    """
    mixes = stored(spending_mixes(raw_transactions, catalogue)).withColumn("features", array_to_vector("mix")).cache()
    try:
        if mixes.isEmpty():
            return mixes.select("account_id", F.lit(1).alias("segment"))
        models = [KMeans(k=segments, seed=seed, maxIter=50, tol=1e-6).fit(mixes) for seed in range(starts)]
    finally:
        mixes.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(mixes).select("account_id", (F.col("prediction") + 1).cast("int").alias("segment"))
