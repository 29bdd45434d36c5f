from __future__ import annotations

from pyspark.ml.clustering import KMeans

from tests.tables import with_row_ids
from uptake_atlas.plans.adoption.themes import note_themes


def test_clustering_uses_sparse_feature_vectors(spark, tables, monkeypatch):
    stored_value_counts, original_fit = [], KMeans.fit

    def spy_fit(estimator, vectors_df):
        stored_value_counts.extend(
            len(row.features.values) for row in vectors_df.collect()
        )
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    notes = ["heart rhythm", "bone scans", "safer falls"]
    note_themes(
        spark,
        tables(
            portfolio_exports=with_row_ids(
                ("A", None, note, None, None, note) for note in notes
            )
        ),
    )
    assert stored_value_counts == [2, 2, 2]
