"""Learning the stored genre flag from artists' tags.

Artists whose stored ``is_metal`` is set are the labelled examples; every
artist row is scored.  An artist's features are the tags of the tag rows it
carries (equal non-NULL id or equal non-NULL name), lower-cased, plus the
words of those tags, as a sparse bag of terms.  The model is a logistic
regression trained with Spark MLlib, whose gradient steps are distributed
aggregations.  Terms are hashed to features, so rare terms count too and no
vocabulary is kept; what reaches the driver is one weight per feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.columns import lower_ascii
from tunelake.operators.graph import memberships
from tunelake.sources.tables import Tables


def artist_terms(artist: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """``id, terms``: the distinct lower-cased tags and tag words each artist row carries."""
    members = memberships(artist_tags).withColumn("tag", F.lower(F.trim("tag")))
    by_id = artist.filter(F.col("artist_mbid") != "").select("id", F.lit(0).alias("kind"), F.col("artist_mbid").alias("key"))
    by_name = artist.filter(F.col("artist_name").isNotNull()).select("id", F.lit(1).alias("kind"), F.col("artist_name").alias("key"))
    tags = by_id.unionByName(by_name).join(members, on=["kind", "key"]).select("id", "tag")
    words = tags.select("id", F.explode(F.split(F.regexp_replace(lower_ascii("tag"), r"[^a-z0-9]+", " "), " ")).alias("tag"))
    terms = tags.unionByName(words.filter(F.col("tag") != "")).distinct()
    per_artist = terms.groupBy("id").agg(F.collect_list("tag").alias("terms"))
    return artist.select("id").join(per_artist, on="id", how="left").select(
        "id", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")
    )


def _pipeline(features: int) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_genre_model(
    artist: DataFrame, artist_tags: DataFrame, features: int = 1 << 18
) -> PipelineModel:
    """Fit the tag model on artists whose stored flag is set."""
    labelled = artist_terms(artist, artist_tags).join(
        artist.filter(F.col("is_metal").isNotNull()).select("id", F.col("is_metal").cast("double").alias("label")),
        on="id",
    )
    return _pipeline(features).fit(labelled)


def score_artists(model: PipelineModel, artist: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """Every artist row with its stored flag, the model's genre probability and its prediction."""
    scored = model.transform(artist_terms(artist, artist_tags))
    probability = vector_to_array("probability")[1]
    out = scored.select("id", probability.alias("score"))
    return artist.select("id", "artist_mbid", "artist_name", "is_metal").join(out, on="id").withColumn(
        "predicted", F.col("score") >= 0.5
    )


def learn_genre_flag(artist: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """Fit on the flagged artists and score all of them, including those never flagged."""
    return score_artists(fit_genre_model(artist, artist_tags), artist, artist_tags)


def run_learn_genre_flag(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return learn_genre_flag(t.artist, t.artist_tags)
