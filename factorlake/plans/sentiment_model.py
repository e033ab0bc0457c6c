"""A sentiment scorer learned from vendor-scored news, and gap filling.

The vendor scores only some articles.  A Spark ML pipeline learns the score
from the headline and the whole summary: tokens (any script: splitting is on
white space and punctuation), hashed term frequencies (no vocabulary is
collected on the driver), IDF weights and a ridge regression fitted with
distributed L-BFGS.  Predictions are clipped to [-1, 1].

Articles repeat once per tagged symbol and as exact copies, so training
uses one row per ``article_id``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.numeric import rnd
from factorlake.operators.news import article_tags

NUM_FEATURES = 1 << 18


def articles(news: DataFrame) -> DataFrame:
    """One row per article: its text and vendor sentiment (NULL when unscored)."""
    text = F.concat_ws(" ", F.col("headline"), F.coalesce(F.col("summary"), F.lit("")))
    return news.groupBy("article_id").agg(
        F.min_by(text, F.struct("fetched_at", "symbol")).alias("text"),
        F.max("sentiment").alias("sentiment"),
    )


def sentiment_pipeline(reg_param: float = 0.05, max_iter: int = 50) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\s\p{Punct}]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LinearRegression(
                featuresCol="features", labelCol="sentiment", predictionCol="raw_score",
                regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter,
            ),
        ]
    )


def fit_sentiment_model(scored_articles: DataFrame) -> PipelineModel:
    """Fit on articles with a vendor score."""
    return sentiment_pipeline().fit(scored_articles.where(F.col("sentiment").isNotNull()))


def score_articles(model: PipelineModel, arts: DataFrame) -> DataFrame:
    """Adds ``predicted`` in [-1, 1]."""
    out = model.transform(arts)
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("raw_score")))
    return out.withColumn("predicted", clipped).drop("tokens", "tf", "features", "raw_score")


def holdout_split(arts: DataFrame, test_share: int = 20):
    """Deterministic train / test split by article id (``test_share`` percent held out)."""
    bucket = F.pmod(F.xxhash64("article_id"), F.lit(100))
    return arts.where(bucket >= test_share), arts.where(bucket < test_share)


def holdout_sign_accuracy(news: DataFrame, min_abs: float = 0.3) -> DataFrame:
    """Share of held-out scored articles with |sentiment| >= min_abs whose predicted sign matches."""
    arts = articles(news).where(F.col("sentiment").isNotNull())
    train, test = holdout_split(arts)
    model = fit_sentiment_model(train)
    scored = score_articles(model, test.where(F.abs("sentiment") >= min_abs))
    hit = F.signum("predicted") == F.signum("sentiment")
    return scored.agg(F.avg(hit.cast("double")).alias("sign_accuracy"), F.count(F.lit(1)).alias("articles"))


def headline_sentiment_model(news: DataFrame) -> DataFrame:
    """Learned scores of the articles the vendor left unscored."""
    arts = articles(news).cache()
    try:
        model = fit_sentiment_model(arts)
        return score_articles(model, arts.where(F.col("sentiment").isNull())).select("article_id", "predicted")
    finally:
        arts.unpersist()


def sentiment_gap_fill(news: DataFrame) -> DataFrame:
    """Daily mean sentiment per cleaned tag, vendor score or else the learned one (4 places)."""
    arts = articles(news).cache()
    try:
        model = fit_sentiment_model(arts)
        predicted = score_articles(model, arts.where(F.col("sentiment").isNull())).select("article_id", "predicted")
        tags = article_tags(news).join(predicted, "article_id", "left")
        filled = F.coalesce(F.col("sentiment"), F.col("predicted"))
        return tags.groupBy("symbol", "trade_date").agg(rnd(F.avg(filled), 4).alias("score"))
    finally:
        arts.unpersist()
