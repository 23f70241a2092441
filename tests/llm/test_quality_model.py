from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.quality_model import (
    AdditiveModel,
    QualityTrainingConfig,
    fit_quality_model,
    score_quality,
)
from ordermill.llm.queries import quality_scores
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import (
    index_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_records,
)

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def labels(spark, *records):
    return make_df(
        spark, LABEL_SCHEMA, [dict(zip(LABEL_SCHEMA, record)) for record in records]
    )


def test_per_class_recall_is_high_on_held_out_documents(spark, large_dir):
    results = index_by_id(quality_scores(spark, large_dir))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in results.values()
    )
    for quality in (0, 1):
        class_rows = [
            results[row["doc_id"]]
            for row in read_parquet_records(large_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            >= 0.95
        )


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, data_dir, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    overrides = {
        "labels": {
            "quality": F.when(is_held_out, 1 - F.col("quality")).otherwise(
                F.col("quality")
            )
        },
        "documents": {
            "lang": F.lit("xx"),
            "source": F.lit("other"),
            "n_chars": F.lit(0),
        },
    }
    for table, columns in overrides.items():
        modified_df = spark.read.parquet(f"{data_dir}/{table}.parquet").withColumns(
            columns
        )
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert rows(quality_scores(spark, str(tmp_path))) == rows(
        quality_scores(spark, data_dir)
    )


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(0).random((3_000, 4))
    targets = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)
    models = [
        AdditiveModel.fit(
            features[:2_000], targets[:2_000], QualityTrainingConfig(n_pairs=n_pairs)
        )
        for n_pairs in (0, 1)
    ]
    baseline_accuracy, interaction_accuracy = (
        ((model.probability(features) > 0.5) == targets)[2_000:].mean()
        for model in models
    )
    assert baseline_accuracy < 0.6 and interaction_accuracy > 0.9
    assert list(models[1].tables) == [(0,), (1,), (2,), (3,), (1, 3)]


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts = [
        generate_text(30, seed).replace(" ", " " if seed % 2 else "$$$ ")
        for seed in range(80)
    ]
    edge_cases_df = documents(
        spark, (1, texts[1]), (None, generate_text(200_000)), (100, None), (101, "")
    )
    valid_labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    labels_df = labels(
        spark,
        *valid_labels,
        *valid_labels[:3],
        (None, 1),
        (5, None),
        (100, 0),
        (999, 1),
    )
    docs = (
        make_numbered_documents(spark, texts)
        .union(edge_cases_df)
        .withColumns(dict.fromkeys(["quality", "label", "n_words"], F.lit(1)))
    )
    model = fit_quality_model(docs, labels_df, QualityTrainingConfig(max_rows=60))
    scores = dict(
        rows(
            score_quality(docs.withColumn("score", F.lit("mine")), model),
            "doc_id",
            "score",
        )
    )
    assert (
        scores[0] < 0.1
        and scores[1] > 0.9
        and scores[None] > 0.7
        and scores[100] == scores[101]
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark), labels(spark))
    assert (
        rows(
            score_quality(make_numbered_documents(spark, ["a b", None]), model), "score"
        )
        == [(pytest.approx(0.5),)] * 2
    )
    assert score_quality(documents(spark), model).isEmpty()
