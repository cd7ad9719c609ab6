"""Reader of labelled image folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import seeded_uniform
from cohortkit.operators.keys import number_rows, rank_index
from cohortkit.plans.common import materialize


def read_image_folders(spark: SparkSession, path: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """The images under ``path/<class>/<number>.<type>`` as pixels, with their class and their part of the data.

    ``pixels`` is the brightness, 0 to 255, row by row; of colour images it is the rounded mean of the three colours.
    Classes are numbered from 0 in the order of their names. A seeded draw puts floor(share x n) of the n images into part
    'validation', the others into 'train'. Files that can't be read as images are left out; a file whose name isn't a number
    has a null id.
    """
    raw = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True).load(path)
    steps = F.split("image.origin", "/")
    images = raw.select(
        "image.origin", F.regexp_extract(F.element_at(steps, -1), r"^(.*?)(\.[^.]*)?$", 1).try_cast("long").alias("image_id"),
        F.url_decode(F.replace(F.element_at(steps, -2), F.lit("+"), F.lit("%2B"))).alias("class_name"),
        "image.height", "image.width", F.col("image.nChannels").alias("depth"), F.hex("image.data").alias("digits"))
    values = F.transform(F.regexp_extract_all("digits", F.lit("(..)")), lambda h: F.conv(h, 16, 10).cast("int"))
    starts = F.sequence(F.lit(0), F.col("height") * F.col("width") - 1)
    colours = F.transform(starts, lambda i: F.round(sum(F.get("bytes", i * F.col("depth") + c) for c in range(3)) / 3).cast("int"))
    pixels = F.when(F.col("depth") == 1, F.col("bytes")).otherwise(colours)
    images = materialize(images.withColumn("bytes", values).withColumn("pixels", pixels).drop("bytes", "digits", "depth"))

    names = images.select("origin", "image_id")
    drawn = number_rows(names.orderBy(seeded_uniform(seed, "image_id"), "origin"), "place")
    held_out = drawn.where(F.col("place") < int(share * drawn.count())).select("origin", F.lit("validation").alias("part"))
    classes = rank_index(images.select("class_name"), "class_name", "class_index")
    return images.join(classes, "class_name").join(held_out, "origin", "left").select(
        "image_id", "class_name", F.col("class_index").cast("int").alias("class_index"), "height", "width", "pixels",
        F.coalesce("part", F.lit("train")).alias("part"))
