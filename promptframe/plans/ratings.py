"""Predicting a review's 0-4 rating from its text with Spark ML.

Training uses the published review records (valid UTF-8 text, label 0-4);
records whose ``example_id`` is divisible by 5 are held out.  Labels of the
loaded reviews are never used.

Reviews state their judgement in short predicate sentences ("The wait was
generous.", "The room was disappointing."), while the rest of a text is
mostly filler.  The features are therefore the words that follow "was",
hashed into a fixed-size vector (nothing is collected to build a vocabulary),
and the model is an L1-regularised multinomial logistic regression.  Every
stage is a distributed Spark ML stage.  The holdout accuracy and the accuracy
of always predicting the most common training label are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.session import table_location
from promptframe.sources.records import utf8_text
from promptframe.sources.tables import read_table, write_table

HOLDOUT_MODULUS = 5


@dataclass
class RatingModel:
    model: PipelineModel
    holdout_accuracy: float
    baseline_accuracy: float
    majority_label: int


def training_examples(examples: DataFrame) -> DataFrame:
    """(example_id, text, label, holdout) for records with valid text and a 0-4 label."""
    text = utf8_text(F.col("text"))
    return (examples.select("example_id", text.alias("text"), F.col("label").cast("int").alias("label"))
            .where(F.col("text").isNotNull() & F.col("label").between(0, 4))
            .withColumn("holdout", (F.col("example_id") % HOLDOUT_MODULUS) == 0))


# Words that follow "was": the judgement in sentences such as "The food was cold."
PREDICATE_WORDS = r"\\bwas (\\p{L}+)"


def rating_pipeline(features: int = 1 << 12, reg: float = 0.005, iterations: int = 25) -> Pipeline:
    words = SQLTransformer(
        statement=f"SELECT *, regexp_extract_all(lower(text), '{PREDICATE_WORDS}', 1) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=iterations, regParam=reg,
                            elasticNetParam=1.0, family="multinomial")
    return Pipeline(stages=[words, tf, lr])


def train_rating_model(examples: DataFrame, seed: int = 7) -> RatingModel:
    data = training_examples(examples).cache()
    train = data.where(~F.col("holdout"))
    test = data.where(F.col("holdout"))
    model = rating_pipeline().fit(train)
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).first()
    majority_label = int(majority["label"]) if majority else 0
    scored = model.transform(test)
    stats = scored.agg(F.avg((F.col("prediction").cast("int") == F.col("label")).cast("double")).alias("acc"),
                       F.avg((F.col("label") == F.lit(majority_label)).cast("double")).alias("base")).first()
    data.unpersist()
    return RatingModel(model, float(stats["acc"] or 0.0), float(stats["base"] or 0.0), majority_label)


def rate_reviews(model: RatingModel, reviews: DataFrame) -> DataFrame:
    texts = reviews.where(F.col("text").isNotNull()).select("review_id", "text")
    return model.model.transform(texts).select("review_id", F.col("prediction").cast("int").alias("predicted_label"))


def review_rating_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Train on published records, report holdout and baseline accuracy, rate every review with text."""
    examples = read_table(spark, source, "review_examples", ["example_id", "label", "text"])
    trained = train_rating_model(examples)
    print(f"holdout accuracy {trained.holdout_accuracy:.4f}; most-common-label baseline "
          f"{trained.baseline_accuracy:.4f} (label {trained.majority_label})")
    metrics = spark.createDataFrame([(trained.holdout_accuracy, trained.baseline_accuracy, trained.majority_label)],
                                    "holdout_accuracy double, baseline_accuracy double, majority_label int")
    metrics.write.mode("overwrite").parquet(table_location(spark, "review_rating_metrics", scope=source))
    reviews = read_table(spark, source, "reviews", ["review_id", "text"])
    return write_table(rate_reviews(trained, reviews), table_location(spark, "review_ratings", scope=source))
