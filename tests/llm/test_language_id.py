import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import SYLLABLES, documents, generate_text
from touchline.llm.byte_cnn import ByteNetwork, NetworkConfig
from touchline.llm.language_id import identify_languages, train_language_model

NETWORK_CONFIG = NetworkConfig(steps=80)
LABELLED_ROWS = [
    *(
        (seed, generate_text(seed, 80, language), language)
        for language in SYLLABLES
        for seed in range(12)
    ),
    (None, None, "dd"),
    (50, "12345", "dd"),
    (51, generate_text(51, 80), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_ROWS), NETWORK_CONFIG)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(NetworkConfig(window_bytes=12, filters_per_width=2), 3)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    windows = rng.integers(0, 257, (5, network.shape.span))
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        pooled = network._responses(network._patches(windows)).max(axis=0)
        return -np.log(network._classify(pooled)[1][np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        base_loss = compute_loss()
        network.weights[name] += 1e-7 * gradient
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_classifies_short_unseen_texts(model):
    expected = [language for language in SYLLABLES for _ in range(40)]
    texts = [
        generate_text(100 + seed, 6, language) for seed, language in enumerate(expected)
    ]
    assert model.languages == tuple(SYLLABLES)
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == expected


def test_classifies_edge_cases_and_long_mixed_language_text(spark, model):
    long_text = f"{generate_text(1, 5_000, 'aa')} {generate_text(2, 400_000, 'bb')}"
    texts = [
        None,
        "",
        "12 + 3 …",
        long_text,
        generate_text(3, 20, "cc"),
        generate_text(3, 20, "cc"),
    ]
    docs = documents(spark, texts).withColumn("score", lit("mine"))
    actual = sorted(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score").collect()
    )
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "bb", "cc", "cc"]
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert all(0.9 < row.score <= 1 for row in actual[3:])


def test_training_depends_only_on_texts_and_labels(spark, model):
    modified_rows = [
        (7, text, language, "other") for _, text, language in reversed(LABELLED_ROWS)
    ]
    retrained_model = train_language_model(
        documents(spark, modified_rows), NETWORK_CONFIG
    )
    for name, weights in model.network.weights.items():
        assert np.array_equal(weights, retrained_model.network.weights[name])


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some text", None)])
    prediction = identify_languages(
        docs, train_language_model(docs, NETWORK_CONFIG)
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("und", 0)
