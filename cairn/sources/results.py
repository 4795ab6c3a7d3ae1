"""Recommendation result files: JSON Lines written and read back.

Results carry their order as ``rank`` (and ``weather_rank``) columns, so a
reader takes every part file and never depends on line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.geometry import point_geojson

POINT_DDL = "type string, coordinates array<double>"


def write_results(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines; the centroid becomes GeoJSON Point text.

    Null fields are left out of a line, as Spark's JSON writer does.
    """
    out = df
    if "centroid_lon" in df.columns:
        out = df.withColumn("centroid", point_geojson(F.col("centroid_lon"),
                                                      F.col("centroid_lat"))).drop(
            "centroid_lon", "centroid_lat")
    out.write.mode("overwrite").json(path)


def read_results(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read every part file of a result folder with a fixed schema.

    A ``centroid`` text column is parsed back to ``centroid_lon`` and
    ``centroid_lat``.
    """
    df = spark.read.schema(schema).json(path)
    if "centroid" in df.columns:
        pt = F.from_json("centroid", POINT_DDL)
        df = (df.withColumn("centroid_lon", F.get(pt["coordinates"], 0))
              .withColumn("centroid_lat", F.get(pt["coordinates"], 1)).drop("centroid"))
    return df


def result_schema(df: DataFrame) -> str:
    """The DDL schema of the written form of ``df``."""
    fields = []
    for f in df.schema.fields:
        if f.name in ("centroid_lon", "centroid_lat"):
            continue
        fields.append(f"{f.name} {f.dataType.simpleString()}")
    if "centroid_lon" in df.columns:
        fields.append("centroid string")
    return ", ".join(fields)


def shape_results(df: DataFrame) -> DataFrame:
    """Reshape read-back results for presentation.

    ``name`` becomes ``_name``, ``place_id`` becomes ``_place_id`` and the
    centroid becomes a ``[lon, lat]`` array; the elevation gain is added.
    """
    out = df.withColumnsRenamed({"name": "_name", "place_id": "_place_id"})
    if "centroid_lon" in out.columns:
        out = out.withColumn("centroid", F.array("centroid_lon", "centroid_lat")).drop(
            "centroid_lon", "centroid_lat")
    if "max_elevat" in out.columns and "min_elevat" in out.columns:
        out = out.withColumn("elevationGain", F.col("max_elevat") - F.col("min_elevat"))
    return out
