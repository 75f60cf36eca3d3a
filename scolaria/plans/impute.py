"""Predict the missing published flag of clean records.

A Spark ML pipeline (JVM-side, distributed): words of the project name and
description hashed into term frequencies and weighted by IDF, the school
one-hot encoded, the year as a number; logistic regression trained on the
records whose flag is known, applied to those where it is missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.plans.clean import clean_records_frame
from scolaria.schema import CLEAN_KEY
from scolaria.storage import new_run_dir, write_then_read


def features_of(clean: DataFrame) -> DataFrame:
    return clean.select(
        *CLEAN_KEY,
        "publie",
        F.concat_ws(" ", F.coalesce("projet", F.lit("")), F.coalesce("description_projet", F.lit(""))).alias("_text"),
        # An unnamed school is its own category (an empty category name is not allowed).
        F.when(F.length("ecole") > 0, F.col("ecole")).otherwise(F.lit("(none)")).alias("_school"),
        F.coalesce(F.col("annee"), F.lit(0)).cast("double").alias("_year"),
        F.col("publie").cast("double").alias("label"),
    )


def flag_pipeline(num_features: int = 1 << 14) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
            StringIndexer(inputCol="_school", outputCol="_school_ix", handleInvalid="keep"),
            OneHotEncoder(inputCol="_school_ix", outputCol="_school_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=["_tfidf", "_school_vec", "_year"], outputCol="features"),
            LogisticRegression(maxIter=20, regParam=1.0, elasticNetParam=0.0),
        ]
    )


def train(labeled: DataFrame) -> PipelineModel:
    return flag_pipeline().fit(labeled)


def held_out_accuracy(clean: DataFrame, seed: int = 7) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on a 20% held-out split of the
    records whose flag is known."""
    data = features_of(clean).where(F.col("label").isNotNull())
    # A hash of the record key picks the held-out fifth, whatever the partitioning.
    held = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in CLEAN_KEY]), F.lit(5)) == 0
    train_part, test_part = data.where(~held), data.where(held)
    model = train(train_part)
    scored = model.transform(test_part)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    major = train_part.agg(F.avg("label")).first()[0]
    base = test_part.agg(F.avg((F.col("label") == F.lit(1.0 if major >= 0.5 else 0.0)).cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)


def impute_flags(clean: DataFrame, work: str) -> DataFrame:
    """Clean-record key, predicted flag and its probability for records without a flag."""
    feats = write_then_read(features_of(clean), f"{work}/features")
    model = train(feats.where(F.col("label").isNotNull()))
    scored = model.transform(feats.where(F.col("label").isNull()))
    return scored.select(
        *CLEAN_KEY,
        (F.col("prediction") == 1.0).alias("publie_predicted"),
        vector_to_array("probability")[1].alias("probability_true"),
    )


def impute_published_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted published flag of every clean record that lacks one."""
    return impute_flags(clean_records_frame(spark, tables_dir), new_run_dir(spark, "impute_published_flag"))
