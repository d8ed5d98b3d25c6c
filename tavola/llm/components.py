"""Connected components of links between ids, found by Spark in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola.session import checkpoint_root


def components(links: DataFrame, rounds: int = 40) -> DataFrame:
    """Give every linked id the smallest id it can reach.

    ``links`` has the id columns ``a`` and ``b``; order, repeated rows and self-links don't
    matter, and rows with a null are ignored. Returns ``id`` and ``component`` for each id with
    a link to another one. Each round points all neighbours of an id at the smallest of them
    (large and small stars), which takes a number of rounds that grows with the logarithm of the
    longest chain. Rounds are cut by ``checkpoint()``; no links reach the driver.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct().checkpoint()
    for _ in range(rounds):
        if settled(stars):
            break
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("centre")).agg(F.min(F.least("high", "low")).alias("least"))
        large = both.where("high < low").join(least, F.col("high") == F.col("centre")).select(
            F.col("low").alias("high"), F.col("least").alias("low")
        ).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        stars = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        stars = stars.where("high <> low").distinct().checkpoint()
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    roots = stars.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)


def settled(stars: DataFrame) -> bool:
    """Whether every id points at one other id, which itself points nowhere."""
    ends = stars.select(F.explode(F.array(
        F.struct(F.col("high").alias("id"), F.lit(1).alias("points"), F.lit(0).alias("met")),
        F.struct(F.col("low").alias("id"), F.lit(0).alias("points"), F.lit(1).alias("met")),
    )).alias("end")).select("end.*")
    roles = ends.groupBy("id").agg(F.sum("points").alias("points"), F.max("met").alias("met"))
    return roles.where("points + met > 1").isEmpty()
