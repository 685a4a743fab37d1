import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from quipu.operators.perceptron import PerceptronClassifier, add_gradient, minimise

SETTINGS = {"labelCol": "label", "featuresCol": "features", "layers": [2, 5, 4, 3], "blockSize": 128, "seed": 12345}


def rows(spark, n):
    # Made-up rows: the class follows from the sum of two features.
    a, b = np.random.default_rng(4).uniform(-2, 2, (2, n))
    df = spark.createDataFrame([(float(u), float(v), float((u + v > -1) + (u + v > 1))) for u, v in zip(a, b)],
                               "a double, b double, label double").repartition(3)
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def test_steps_are_those_of_mllib(spark):
    train = rows(spark, 1500).coalesce(1).limit(1280).cache()  # whole blocks, as MLlib averages over blocks
    for steps in (0, 1, 12):
        ours = PerceptronClassifier(maxIter=steps, **SETTINGS).fit(train)
        theirs = MultilayerPerceptronClassifier(maxIter=steps, **SETTINGS).fit(train)
        assert np.allclose(ours.weights.toArray(), theirs.weights.toArray(), rtol=1e-5, atol=1e-6)
        assert ours.getMaxIter() == steps
    train.unpersist()


def test_no_rows_leave_the_random_start(spark):
    start = PerceptronClassifier(maxIter=0, **SETTINGS).fit(rows(spark, 5)).weights
    assert PerceptronClassifier(maxIter=5, **SETTINGS).fit(rows(spark, 5).where("a > 9")).weights == start


def test_gradient_matches_differences_of_the_loss():
    random = np.random.default_rng(1)
    features, labels = random.normal(size=(2, 50)), random.integers(0, 3, 50)
    weights, found = random.normal(size=54), np.zeros(54)
    add_gradient(weights, [2, 5, 4, 3], features, labels, found)
    for i in range(54):
        up, down = (add_gradient(weights + s * 1e-5 * np.eye(54)[i], [2, 5, 4, 3], features, labels, np.zeros(54)) for s in (1, -1))
        assert found[i] == pytest.approx((up - down) / 2e-5, abs=1e-5)


def test_minimise_finds_the_bottom_of_a_curved_valley():
    def valley(at):
        x, y = at
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
    assert minimise(valley, np.array([-1.2, 1.0]), 200, 1e-12) == pytest.approx([1, 1], abs=1e-4)
