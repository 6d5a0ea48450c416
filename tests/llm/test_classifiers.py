import random
import shutil
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from wattloom.llm import quality, queries
from wattloom.llm.positive_unlabelled import fit_non_negative_pu
from wattloom.llm.quality import QualityModel
from wattloom.llm.samples import sample_with_texts
from wattloom.llm.toxicity import ToxicityModel

# Synthetic insults with a shared stem. The last variant is held out of the confirmed positives.
INSULTS = ["grumblok", "grumblix", "grumblar", "grumblest"]


def collect_scores(model, docs) -> np.ndarray:
    return np.array([row.score for row in collect_sorted_by_id(model.score(docs))])


def test_knn_detects_low_quality_text_and_matches_brute_force(spark):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: (text.split()[0] + " ") * 40,
    ]
    texts = [generate_text(rng, rng.randint(20, 90)) for _ in range(400)]
    texts = [
        rng.choice(corruptions)(text) if doc_id % 4 == 0 else text
        for doc_id, text in enumerate(texts)
    ]
    docs = make_documents_df(spark, texts)
    labels = docs.where("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id % 4 > 0 AND doc_id != 1) AS quality"
    )
    model = QualityModel.fit(docs, labels, max_examples=150)
    scores = collect_scores(model, docs)
    assert len(model.labels) == 150
    assert list(scores[200:] >= 0.5) == [doc_id % 4 > 0 for doc_id in range(200, 400)]

    latent = quality.compute_term_vectors(pa.array(texts)) @ model.projection
    for similarities, score in zip(
        latent @ model.examples.T / np.linalg.norm(latent, axis=1)[:, None], scores
    ):
        nearest = np.argsort(-similarities)[: model.neighbours]
        weights = similarities[nearest] ** quality.SHARPNESS
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=weights), abs=1e-4
        )


def test_detects_toxic_text_without_negative_labels(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(1500):
        words = generate_text(rng, rng.randint(30, 200)).split()
        if doc_id % 5 == 0:
            words += rng.choices(
                INSULTS if doc_id >= 500 else INSULTS[:-1], k=2 + len(words) // 50
            )
        texts.append(" ".join(rng.sample(words, len(words))))
    docs = make_documents_df(spark, texts)
    positives = docs.where("doc_id % 5 = 0 AND doc_id < 500")
    scores = collect_scores(
        ToxicityModel.fit(docs, positives, prior=0.2, bag_size=600), docs
    )
    is_toxic = np.arange(1500) % 5 == 0
    assert (scores[~is_toxic] < 0.5).all()
    assert (scores[500:][is_toxic[500:]] >= 0.5).mean() > 0.97


def test_detects_sparse_insults_in_long_texts_without_false_positives(spark):
    rng = random.Random(3)

    def make_text(n_words: int, is_toxic: bool) -> str:
        return " ".join(
            [generate_text(rng, n_words), *rng.choices(INSULTS, k=4 * is_toxic)]
        )

    docs = make_documents_df(
        spark,
        [make_text(rng.choice([30, 100, 300, 1500]), i % 5 == 0) for i in range(1000)],
    )
    model = ToxicityModel.fit(docs, docs.where("doc_id % 10 = 0"), prior=0.2)
    assert (model.weights >= 0).all()
    is_toxic = [True, False] * 5
    assert (
        list(
            collect_scores(
                model,
                make_documents_df(
                    spark, [make_text(8000, toxic) for toxic in is_toxic]
                ),
            )
            >= 0.5
        )
        == is_toxic
    )


def test_sign_constrained_features_have_non_negative_weights():
    is_positive = np.arange(1000) < 300
    unlabelled = np.column_stack([is_positive, ~is_positive]).astype(float)
    weights, bias = fit_non_negative_pu(
        unlabelled[:100], unlabelled, prior=0.3, n_signs=2
    )
    assert weights[0] > 0 == weights[1]
    assert ((unlabelled @ weights + bias > 0) == is_positive).all()


def test_risk_correction_recovers_unlabelled_positives():
    rng = np.random.default_rng(2)
    is_positive = np.arange(2000) < 1400
    positives = rng.normal(1, 1, (300, 6))
    unlabelled = rng.normal(2 * is_positive - 1, 1, (6, 2000)).T
    weights, bias = fit_non_negative_pu(positives, unlabelled, prior=0.7)
    assert ((unlabelled @ weights + bias > 0) == is_positive).mean() > 0.96


def test_edge_case_texts_and_missing_labels_produce_valid_scores(spark):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "good words", "$$ $$"]
    ).withColumn("score", lit("replaced"))
    labels = [(9, 1), (9, 1), (10, 0), (0, 1), (1, None), (None, 0), (999, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scores = collect_scores(QualityModel.fit(docs.union(docs), labels), docs)
    assert list(scores[:3]) == pytest.approx([2 / 3] * 3)
    assert ((scores >= 0) & (scores <= 1)).all()
    assert set(collect_scores(QualityModel.fit(docs, labels.limit(0)), docs)) == {0.5}
    for positives in (labels, labels.limit(0)):
        assert collect_scores(
            ToxicityModel.fit(docs, positives, 0.25), docs
        ) == pytest.approx(0.25)
    empty_df = docs.limit(0)
    for model in (
        QualityModel.fit(empty_df, labels),
        ToxicityModel.fit(empty_df, labels, 0.0),
    ):
        assert model.score(empty_df).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, ["text"] * 100)
    first, second = (
        collect_sorted_by_id(sample_with_texts(df.select("doc_id"), df, 10))
        for df in (docs, docs.repartition(7))
    )
    assert first == second and len(first) == 10


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_jobs_predict_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(
        **{label: labels[label].mask(held_out, 1 - labels[label])}
    ).to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    result, flipped = (
        job(spark, str(path)).toPandas().sort_values("doc_id")
        for path in (sample_dir, tmp_path)
    )
    np.testing.assert_allclose(flipped.score, result.score)
    merged = labels.merge(result)
    assert list(merged.held_out) == list(held_out)
    assert (merged.predicted == merged[label])[merged.held_out].mean() > 0.95
