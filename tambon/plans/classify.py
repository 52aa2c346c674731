"""Category suggestion from complaint text with Spark ML.

A multinomial naive Bayes model over hashed token counts: tokens are the
same letter/digit/mark runs as the search jobs (Thai runs stay whole), the
counts are hashed into a fixed-width sparse vector (no vocabulary pass, no
driver-side dictionary), and training is one distributed aggregation of
counts per class. The model is trained on complaints created before a
cut-off and judged on those created on or after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.functions.time import ts_lit
from tambon.plans.common import current_complaints
from tambon.plans.text import TOKEN_PATTERN
from tambon.session import materialize, scratch_path
from tambon.sources.tables import Tables

TRAIN_CUTOFF = "2026-05-01 00:00:00"


def labelled_complaints(complaints: DataFrame, categories: DataFrame) -> DataFrame:
    """Current complaints with a known category: text and category code."""
    cur = current_complaints(complaints).select("complaint_id", "created_at", "category_id", "detail")
    return cur.join(categories.select("category_id", F.col("category_code").alias("label_code")), "category_id").select(
        "complaint_id", "created_at", F.coalesce("detail", F.lit("")).alias("detail"), "label_code"
    )


def category_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_code", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="detail", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing),
    ])


def train_category_model(complaints: DataFrame, categories: DataFrame, cutoff: str = TRAIN_CUTOFF) -> PipelineModel:
    train = labelled_complaints(complaints, categories).where(F.col("created_at") < ts_lit(cutoff))
    return category_pipeline().fit(train)


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """complaint_id, predicted_code and confidence (the winning class
    probability) for rows with ``detail``."""
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("label_code", F.lit(None).cast("string"))
                             if "label_code" not in rows.columns else rows)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels)
    scored = decode.transform(scored)
    return scored.select(
        "*", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def save_model(model: PipelineModel, path: str, cutoff: str) -> None:
    """Save the fitted pipeline with its training cut-off beside it."""
    model.write().overwrite().save(path)
    spark = SparkSession.active()
    spark.createDataFrame([(cutoff,)], "cutoff string").coalesce(1).write.mode("overwrite").json(f"{path}/training_cutoff")


def category_classifier(complaints: DataFrame, categories: DataFrame, cutoff: str = TRAIN_CUTOFF,
                        model_path: str | None = None) -> DataFrame:
    """Train on complaints created before ``cutoff``, predict the category
    of those created on or after it."""
    model = train_category_model(complaints, categories, cutoff)
    if model_path:
        save_model(model, model_path, cutoff)
    test = labelled_complaints(complaints, categories).where(F.col("created_at") >= ts_lit(cutoff))
    pred = predict_categories(model, test)
    return pred.select(
        "complaint_id", F.col("label_code").alias("true_code"), "predicted_code", F.col("confidence").cast("double")
    )


def run_category_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves the model and its predictions and returns the predictions."""
    t = Tables(spark, base_dir)
    predicted = category_classifier(t.complaints, t.categories, model_path=scratch_path(spark, "category-model"))
    return materialize(predicted, "category-predictions")
