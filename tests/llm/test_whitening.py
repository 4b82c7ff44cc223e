"""Tests for variance-derived covariance and whitening, checked against exact fractions and NumPy."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from tests.frames import create_df
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    create_edge_case_embeddings,
    read_table_rows,
)
from vagalake.llm.vectors import QuantizationGrid
from vagalake.llm.whitening import (
    WhiteningModel,
    exact_covariance,
    fit_whitening,
    identity_error,
    whiten,
    whitened_embeddings,
)


def test_covariance_is_exact_near_int64_overflow(spark):
    values = np.random.default_rng(0).integers(-(2**29), 2**29, (200, 3))
    values[:, 2] = 2**28 + values[:, 2] % 2
    df = create_df(
        spark,
        [(row,) for row in values.astype(float).tolist()],
        "embedding array<double>",
    )
    count, sums, covariance = exact_covariance(
        df.repartition(3), QuantizationGrid(scale=1)
    )
    centred = values.astype(object) - [
        Fraction(total, 200) for total in values.sum(axis=0).tolist()
    ]
    assert (count, list(sums)) == (200, values.sum(axis=0).tolist())
    assert covariance.tolist() == (centred.T @ centred / 200).astype(float).tolist()


@pytest.mark.parametrize("tasks", [1, 7])
def test_shorter_vectors_are_zero_padded_regardless_of_partitioning(spark, tasks):
    vectors = [[], [3.0], [-1.0, 2.0, 0.0, 0.0], [5.0, -2.0], [1.0, 1.0, 4.0]]
    quantized = (
        np.array([vector + [0.0] * (4 - len(vector)) for vector in vectors]) + 1000
    )
    df = create_df(
        spark, [(vector,) for vector in vectors], "embedding array<double>"
    ).repartition(tasks)
    count, sums, covariance = exact_covariance(
        df, QuantizationGrid(scale=1, offset=1000)
    )
    assert (count, list(sums)) == (5, quantized.sum(axis=0).tolist())
    assert covariance == pytest.approx(np.cov(quantized.T, bias=True))


@pytest.mark.parametrize("fitted_rows", [0, 1, 100])
def test_model_output_is_identical_after_save_and_load(spark, tmp_path, fitted_rows):
    df = create_edge_case_embeddings(spark)
    model = fit_whitening(df.limit(fitted_rows), QuantizationGrid(scale=100, offset=7))
    model.save(spark, str(tmp_path / "model"))
    loaded = WhiteningModel.load(spark, str(tmp_path / "model"))
    assert whiten(df, loaded).collect() == whiten(df, model).collect()
    assert loaded.explained.tolist() == model.explained.tolist()


def test_whitened_embeddings_match_numpy(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(quantized.T, bias=True))
    expected = (
        (quantized - quantized.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, :-33:-1]

    result = (
        whitened_embeddings(spark, medium_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = result.whitened.to_numpy().reshape(-1, 32)
    assert whitened * np.sign((whitened * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-7
    )
    assert (
        result.deviation.tolist()[::32]
        == ((len(rows) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert result.explained.tolist()[:32] == pytest.approx(
        variances[:-33:-1] / variances.sum()
    )
    assert (
        set(result.n) == {len(rows)}
        and result.identity_error.nunique() == 1
        and result.identity_error.max() < 1e-9
    )


def test_handles_edge_case_embeddings(spark):
    df = create_edge_case_embeddings(spark)
    model = fit_whitening(df)
    assert (
        model.count == 8
        and len(model.variances) == 3
        and identity_error(df, model) < 1e-9
    )
    assert [row.vec_id for row in whiten(df, model).collect()] == [
        1,
        2,
        2,
        3,
        None,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[]], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[1.0, 2.0], [2.0, 4.0], [4.0, 8.0]], 1),
        ([[math.nan]], 0),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    df = create_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert (
        whitened_embeddings(spark, str(tmp_path)).count() == len(vectors) * components
    )
