"""Ratings that best explain differences between pairs, solved on Spark.

Given rows 'a beat b by d', each name gets the rating r that minimises the sum of (d - r(a) + r(b))^2 plus
the sum of r^2.  The second sum makes the answer unique and pulls names with few rows towards 0.  The
optimum solves a linear system with one equation for each name and one term for each pair that met, so the rows are
aggregated to pairs once, and conjugate gradients then needs only joins of pairs with the current
vector.  Neither the names nor the pairs ever reach the driver; it sees a few sums for each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.sources.workspace import work_folder, written


def pair_ratings(rows: DataFrame, first: str, second: str, difference: str,
                 tolerance: float = 1e-12, max_steps: int = 1000) -> DataFrame:
    """One row per name in `first` or `second`: name, sides (how often it stands in either) and rating.

    Steps end when no rating changes by more than about `tolerance`.  Rows in which the three columns
    aren't all set are ignored.  A row naming one name twice counts as two sides and moves no rating.
    """
    folder = work_folder(rows.sparkSession, "ratings")
    a, b, d = F.col(first), F.col(second), F.col(difference).cast("double")
    sides = rows.where(a.isNotNull() & b.isNotNull() & d.isNotNull()).select(F.inline(F.array(
        F.struct(a.alias("name"), b.alias("other"), d.alias("d")), F.struct(b.alias("name"), a.alias("other"), (-d).alias("d")))))
    pairs = written(sides.groupBy("name", "other").agg(F.count("*").alias("n"), F.sum("d").alias("d")), f"{folder}/pairs")
    met = F.when(F.col("name") != F.col("other"), F.col("n")).otherwise(0)
    # x: ratings; r: what they leave unexplained; p: the direction to go; weight: each name's own coefficient.
    state = pairs.groupBy("name").agg(F.sum("n").alias("sides"), (F.sum(met) + 1.0).alias("weight"), F.sum("d").alias("r")) \
        .select("name", "sides", "weight", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("weight")).alias("p"))
    links = pairs.where("name != other").select("name", "other", "n")
    for step in range(max_steps):
        # Writing each step keeps the plan short and lets a lost executor restart from the last one.
        state = written(state, f"{folder}/state-{step}")
        others = links.join(state.select(F.col("name").alias("other"), F.col("p").alias("q")), "other") \
            .groupBy("name").agg(F.sum(F.col("n") * F.col("q")).alias("pull"))
        moved = written(state.join(others, "name", "left").withColumn(
            "q", F.col("weight") * F.col("p") - F.coalesce("pull", F.lit(0.0))).drop("pull"), f"{folder}/moved-{step}")
        r, q, w = F.col("r"), F.col("q"), F.col("weight")
        sums = moved.agg(F.sum(r * r / w).alias("rr"), F.sum(F.col("p") * q).alias("pq"), F.sum(r * q / w).alias("rq"),
                         F.sum(q * q / w).alias("qq"), F.max(F.abs(r / w)).alias("change")).first()
        if not sums.change or sums.change <= tolerance:
            break
        length = sums.rr / sums.pq
        turn = max(0.0, sums.rr - 2 * length * sums.rq + length ** 2 * sums.qq) / sums.rr
        left = r - length * q
        state = moved.select("name", "sides", "weight", (F.col("x") + length * F.col("p")).alias("x"), left.alias("r"),
                             (left / w + turn * F.col("p")).alias("p"))
    else:
        raise ArithmeticError(f"the ratings still change after {max_steps} steps")
    return state.select("name", "sides", F.col("x").alias("rating"))
