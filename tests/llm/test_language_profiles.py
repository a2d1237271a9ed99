"""Held-out accuracy and odd texts."""

import os

from pyspark.sql import functions as F

from pawhouse.llm.language_profiles import identify, learn_profiles
from pawhouse.llm.queries import predicted_languages
from tests.llm.helpers import ODD_TEXTS


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = predicted_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([("xx", "the cat sat on the mat"), ("yy", "der hund und die katze"), (None, "x"), ("zz", None)], "lang string, text string")
    profiles = learn_profiles(docs)
    assert sorted(profiles) == ["xx", "yy"]
    rows = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate([*ODD_TEXTS, "the mat", "und der"])], "lang long, text string, score double")
    got = [r.lang_pred for r in identify(rows, profiles).orderBy("lang").collect()]
    assert got[:4] == ["und"] * 4 and got[-2:] == ["xx", "yy"]
    assert {r.lang_pred for r in identify(rows, learn_profiles(docs.limit(0))).collect()} == {"und"}
