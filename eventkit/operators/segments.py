"""Division of rows into segments that are alike in several measures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.session import work_root

#: Side of the cells that rows are summed up in, in standard deviations.
CELL = 0.1


def add_segments(rows: DataFrame, measures: Mapping[str, Column], segments: int, name: str = "segment",
                 tries: int = 8) -> DataFrame:
    """Add `name`, from 0: the segment whose mean is nearest in the standardised measures.

    Measures must not be null. One that is equal for all rows plays no part. k-means depends on where it
    starts, so it runs `tries` times and the division with the least squared distances is taken. It
    runs on small cells of alike rows, weighted by their number, whose count hardly grows with the rows.
    `rows` is read several times, so pass a written table. Without rows there are no segments.
    """
    spread = rows.agg(F.count("*").alias("n"), *[f(c).alias(f"{m}_{f.__name__}") for m, c in measures.items()
                                                 for f in (F.min, F.max, F.avg, F.stddev_pop)]).first()
    if not spread["n"]:
        return rows.withColumn(name, F.lit(None).cast("int"))
    scaled = {f"_z_{m}": (c - spread[f"{m}_avg"]) / spread[f"{m}_stddev_pop"]
              if spread[f"{m}_min"] < spread[f"{m}_max"] else F.lit(0.0) for m, c in measures.items()}
    points = rows.withColumns(scaled)
    work_root(rows.sparkSession)
    cells = points.groupBy(*[F.round(F.col(z) / CELL).alias(f"_cell{z}") for z in scaled]).agg(
        F.count("*").cast("double").alias("_weight"), *[F.avg(z).alias(z) for z in scaled])
    vectors = VectorAssembler(inputCols=list(scaled), outputCol="_point")
    cells = vectors.transform(cells).select("_point", "_weight").checkpoint()
    models = [KMeans(k=segments, seed=seed, featuresCol="_point", predictionCol=name, weightCol="_weight",
                     maxIter=50).fit(cells) for seed in range(tries)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(vectors.transform(points)).select(*rows.columns, name)
