"""Dense, single-machine reference implementations of the embedding and the design matrix."""

import numpy as np
import pandas as pd

from tests.support import run_sql_definition, collect_rows, run_sql

SCORE_COLUMNS = [f"cat{number}" for number in range(1, 9)]


def principal_components(data_dir):
    """Return the indicator matrix (a row per record, in line order), PCA loadings and variances."""
    query = "SELECT business_id, categories FROM businesses ORDER BY line_no"
    records = collect_rows(run_sql(data_dir, query))
    category_sets = [set((text or "").split(", ")) for _, text in records]
    vocabulary = sorted(set().union(*category_sets))
    indicator_rows = [
        [float(name in categories) for name in vocabulary]
        for categories in category_sets
    ]
    indicators = pd.DataFrame(
        indicator_rows, [record[0] for record in records], vocabulary
    )
    _, singular_values, axes = np.linalg.svd(
        indicators - indicators.mean(), full_matrices=False
    )
    components = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:8]]
    return (
        indicators,
        pd.DataFrame(components, SCORE_COLUMNS, vocabulary).T,
        singular_values**2 / (len(records) - 1),
    )


def embedding(data_dir):
    """Return the eight PCA scores of each business, indexed by ``business_id``."""
    indicators, loadings, _ = principal_components(data_dir)
    scores = (indicators - indicators.mean()) @ loadings
    return scores[~scores.index.duplicated(keep="last")].rename_axis("business_id")


def design_matrix(data_dir, table_name):
    """Return the rows of ``table_name`` in line order, joined with the 49 measured features."""
    users_pdf = run_sql_definition(data_dir, "user_features").to_pandas()
    businesses_pdf = run_sql_definition(
        data_dir, "business_features_without_embedding"
    ).to_pandas()
    pairs_pdf = run_sql(data_dir, f"FROM {table_name} ORDER BY line_no").to_pandas()
    businesses_pdf = businesses_pdf.join(embedding(data_dir), "business_id")
    return pairs_pdf.merge(users_pdf, "left", "user_id").merge(
        businesses_pdf, "left", "business_id"
    )


def pandas_to_rows(pdf):
    """Convert a pandas DataFrame to tuples of Python values, with None for missing values."""
    return [
        tuple(row)
        for row in pdf.astype(object).where(pdf.notna(), None).values.tolist()
    ]
