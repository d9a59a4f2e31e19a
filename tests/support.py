"""Helpers for building small test tables and comparing results with DuckDB and brute-force references."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from footfall.operators.features import model_columns
from footfall.schemas import EVENT_TYPES

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
MONDAY_MS = 1_704_067_200_000


def event(timestamp_ms, visitor, name="view", item=1, transaction=None, referrer=None):
    return timestamp_ms, visitor, name, item, transaction, referrer


def event_frame(spark, rows):
    return spark.createDataFrame(event_table(rows))


def event_table(rows):
    schema = pa.schema(
        {
            name: pa.int64() if dtype == "bigint" else pa.string()
            for name, dtype in EVENT_TYPES.items()
        }
    )
    return make_arrow_table(schema, rows)


def make_arrow_table(schema, rows):
    schema = pa.schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def vector_table(vectors, labels=None):
    vectors = np.asarray(vectors, dtype=float)
    return pa.table(
        {
            "visitorid": np.arange(len(vectors)),
            "components": pa.array(vectors.tolist(), pa.list_(pa.float64())),
            "purchased": (
                np.ones(len(vectors), np.int32) if labels is None else np.int32(labels)
            ),
        }
    )


def vector_frame(spark, vectors, labels=None):
    """Build a DataFrame of visitor vectors with IDs starting at 0. Labels default to 1 (purchased)."""
    return spark.createDataFrame(vector_table(vectors, labels))


def make_classification_data(size, seed=0, num_features=4):
    """Generate vectors and labels with about 20% positives and a partly nonlinear decision boundary."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(size, num_features))
    log_odds = 3 * vectors[:, 0] + 3 * np.abs(vectors[:, 1]) - 5.5
    return vectors, (rng.random(size) < 1 / (1 + np.exp(-log_odds))).astype(int)


def load_vectors(data_dir):
    """Return the IDs, vectors and labels from `visitor_vectors`, sorted by visitor ID."""
    pdf = pd.read_parquet(f"{data_dir}/visitor_vectors.parquet").sort_values(
        "visitorid"
    )
    return pdf.visitorid.to_numpy(), np.stack(pdf.components), pdf.purchased.to_numpy()


def load_model_features(data_dir):
    profiles = (
        pd.read_parquet(f"{data_dir}/visitor_profiles.parquet")
        .set_index("visitorid")
        .sort_index()
    )
    return profiles[model_columns(profiles)].astype(float)


def to_pandas(df, *sort_cols):
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def read_export(export_dir):
    return pd.concat(
        map(pd.read_csv, sorted(Path(export_dir).glob("*.csv"))), ignore_index=True
    )


def run_sql(sql, data_dir=None, **tables):
    """Run DuckDB SQL over the Parquet tables in a directory, or over named Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        _normalize_for_comparison(t if isinstance(t, pa.Table) else t.toArrow())
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for name, left, right in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def pairwise_distances(left, right):
    return np.sqrt(
        sum(np.square(a[:, None] - b) for a, b in zip(left.T, right.T, strict=True))
    )


def fit_reference_ridge(vectors, labels):
    inputs = np.column_stack([np.ones(len(labels)), vectors])
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([0.0] + [1.0] * vectors.shape[1])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(200):
        prob = 1 / (1 + np.exp(-inputs @ coefficients))
        hessian = inputs.T * (weights * prob * (1 - prob)) @ inputs + penalty
        coefficients -= 0.5 * np.linalg.solve(
            hessian, inputs.T @ (weights * (prob - labels)) + penalty @ coefficients
        )
    return coefficients


def fit_reference_pca(train_pdf):
    """Fit PCA on standardized data and return a projection function that retains over 90% of the variance."""
    mean = train_pdf.mean()
    std = train_pdf.std(ddof=0).replace(0, 1)
    _, singular_values, components = np.linalg.svd(
        (train_pdf - mean) / std, full_matrices=False
    )
    components = components[
        : 1
        + np.argmax(np.cumsum(singular_values**2) > 0.9 * np.sum(singular_values**2))
    ]
    return lambda pdf: ((pdf[train_pdf.columns] - mean) / std).to_numpy() @ components.T


def tree_depth(trees):
    depth, nodes = -1, trees.roots
    while len(nodes):
        left_children = trees.left[nodes[trees.left[nodes] != nodes]]
        depth = depth + 1
        nodes = np.concatenate([left_children, left_children + 1])
    return depth


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_for_comparison(table):
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns, strict=True)
    }
    scalar_cols = [
        name for name, column in columns.items() if not pa.types.is_list(column.type)
    ]
    sort_cols = sorted(
        scalar_cols, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_cols])
