"""Test whitening against a double-precision NumPy reference. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.llm import jobs
from orderloom.llm.eigenvectors import (
    compute_correction,
    compute_eigenpairs,
    estimate_eigenpairs_float32,
)
from orderloom.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    get_explain_output,
    with_conflicting_columns,
)

SPECTRA = {
    "spread": np.linspace(1, 2, 60),
    "graded": np.logspace(0, -14, 60),
    "closer than single precision": 1 + 1e-9 * np.arange(60),
    "clusters within clusters": np.add.outer(
        np.add.outer([1, 2, 3], 1e-6 * np.arange(4)), 1e-12 * np.arange(5)
    ),
    "just wider than a cluster": 1 + 1.6e-5 * np.arange(60),
    "ties": np.repeat([0.0, 1.0, 5.0], 20),
    "all equal": np.ones(60),
    "beyond the range of single precision": 1e200 * np.linspace(1, 2, 60),
    "many": np.linspace(0.001, 1, 400),
    "one": np.ones(1),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def make_embeddings_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    ).repartition(5)


def whitened(df, model):
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    spectrum = np.sort(SPECTRA[name], axis=None)[::-1]
    matrix, _ = make_matrix_with_spectrum(spectrum)
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert abs(eigenvalues - spectrum).max() < 1e-14 * spectrum[0]
    assert (
        abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * spectrum[0]
    )
    assert abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-14


def test_refinement_step_doubles_correct_digits():
    matrix, eigenvectors = make_matrix_with_spectrum(np.linspace(0.5, 1, 60))
    _, estimate_float32 = estimate_eigenpairs_float32(matrix)
    estimate = estimate_float32.astype(np.float64)
    expected = eigenvectors * np.sign((eigenvectors * estimate).sum(axis=0))
    refined = estimate + estimate @ compute_correction(matrix, estimate, np.arange(60))
    assert (
        estimate_float32.dtype == np.float32
        and abs(estimate - expected).max() > 1e-7
        and abs(refined - expected).max() < 1e-11
    )


def test_subproblem_solves_recover_eigenvectors_unresolved_in_float32():
    matrix, eigenvectors = make_matrix_with_spectrum(
        np.array([1 + 2e-9, 1 + 1e-9, 1, 0.5, 0.25])
    )
    assert (
        abs(
            abs(estimate_eigenpairs_float32(matrix)[1][:, ::-1].T @ eigenvectors)
            - np.eye(5)
        ).max()
        > 0.1
    )
    assert (
        abs(abs(compute_eigenpairs(matrix)[1].T @ eigenvectors) - np.eye(5)).max()
        < 1e-5
    )


def test_job_matches_numpy_reference(spark, corpus_dir, tmp_path):
    table = pq.read_table(
        f"{corpus_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    table = pa.concat_tables([table, table[:3]]).sort_by("vec_id")
    invalid_vectors = [
        None,
        *(
            [entry] + [0.5] * 63
            for entry in (None, math.nan, math.inf, -math.inf, -3e38)
        ),
    ]
    invalid_table = pa.table(
        {"vec_id": range(-len(invalid_vectors), 0), "embedding": invalid_vectors},
        table.schema,
    )
    pq.write_table(
        pa.concat_tables([invalid_table, table]), tmp_path / "embeddings.parquet"
    )
    report = (
        jobs.whiten_embeddings(spark, str(tmp_path))
        .orderBy("component", "vec_id")
        .toArrow()
    )
    actual = {
        name: report[name].to_numpy().reshape(8, len(table)).T
        for name in report.column_names
    }

    quantized = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled_deviations / len(quantized)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(quantized))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]
    assert (actual["vec_id"].T == table["vec_id"].to_numpy()).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(quantized)).all() and (
        actual["deviation"].T == (scaled_deviations * scaled_deviations).sum(axis=1)
    ).all()
    assert (
        abs(
            actual["whitened"] - expected * np.sign(expected[0] * actual["whitened"][0])
        ).max()
        < 1e-11
    )
    assert (
        abs(actual["explained"] * eigenvalues.sum() / eigenvalues[:-9:-1] - 1).max()
        < 1e-13
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-13


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    make_embeddings_df(spark, np.array([[0.0], [1e9], [-1e9]])).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = jobs.whiten_embeddings(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [row.deviation for row in rows] == [0, None, None]
    assert [row.whitened for row in rows] == pytest.approx([0, 1.5**0.5, -(1.5**0.5)])


def test_preserves_precision_with_large_mean_and_unequal_scales(spark):
    rng = np.random.default_rng(1)
    matrix = (
        1e9
        + rng.standard_normal((3000, 12))
        * np.logspace(0, -3, 12)
        @ make_matrix_with_spectrum(np.ones(12))[1]
    )
    df = make_embeddings_df(spark, matrix)
    model = fit_whitening(df)
    result = np.array(whitened(df, model))
    max_error = abs(result.T @ result / len(result) - np.eye(12)).max()
    assert abs(result.mean(axis=0)).max() < 1e-10 and max_error < 1e-8
    assert identity_error(df, model) == pytest.approx(max_error, abs=1e-13)
    assert identity_error(
        make_embeddings_df(spark, 2 * matrix - 1e9), model
    ) == pytest.approx(3, abs=1e-6)
    assert identity_error(df.limit(0), model) is None


def test_edge_case_rows(spark, capsys):
    # These vectors span a plane and have isotropic variance within it.
    planar_vectors = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 20_000,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1e300, 0.0, 0.0],
    ]
    ids = [None, 1, 2, 3, 4, 4, *range(5, 14)]
    df = with_conflicting_columns(
        spark.createDataFrame(
            list(zip(ids, planar_vectors + invalid_vectors, strict=True)),
            EMBEDDINGS_SCHEMA,
        )
    )
    model = fit_whitening(df, 8)
    result = whitened(df, model)
    assert (model.count, model.explained.tolist(), result[8:]) == (
        8,
        [0.5, 0.5],
        [None] * 7,
    )
    assert np.cov(np.array(result[:8]).T, ddof=0) == pytest.approx(np.eye(2))
    assert whiten(df, model).columns == [
        name for name in df.columns if name != "Whitened"
    ] + ["whitened"]
    assert "Exchange" not in get_explain_output(whiten(df, model), capsys)


@pytest.mark.parametrize(
    ("vectors", "result"), [([], []), ([None], [None]), ([[0.1, 0.7]] * 7, [[]] * 7)]
)
def test_zero_variance_yields_no_components(spark, vectors, result):
    df = spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA)
    model = fit_whitening(df)
    assert (whitened(df, model), identity_error(df, model)) == (result, None)


@pytest.mark.parametrize(
    "count", [0, 1, 40], ids=["no vector", "no component", "some components"]
)
def test_saved_model_round_trips_exactly(spark, tmp_path, count):
    vectors = list(
        enumerate(np.random.default_rng(count).normal(1e5, 3, (count + 2, 6)).tolist())
    )
    model = fit_whitening(
        spark.createDataFrame(vectors[2:], EMBEDDINGS_SCHEMA), components=4
    )
    save_whitening(spark, model, f"{tmp_path}/fit")
    loaded_model = load_whitening(spark, f"{tmp_path}/fit")
    held_out_df = spark.createDataFrame(vectors[:2], EMBEDDINGS_SCHEMA)
    assert all(
        np.array_equal(value, getattr(loaded_model, name))
        for name, value in vars(model).items()
    )
    before, after = (
        [row.whitened for row in whiten(held_out_df, fitted_model).collect()]
        for fitted_model in (model, loaded_model)
    )
    assert after == [values and pytest.approx(values, abs=1e-12) for values in before]
