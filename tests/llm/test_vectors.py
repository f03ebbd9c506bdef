"""Near-duplicate vectors against brute force."""

import numpy as np

from eventlens.llm import jobs


def test_links_equal_brute_force(spark, tmp_path):
    random = np.random.default_rng(1)
    centers = random.standard_normal((12, 16))
    vectors = [c + random.standard_normal(16) * 0.05 for c in centers for _ in range(12)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0].tolist(), 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, vectors[0].tolist(), None), (205, [1.0, None], 1), (206, [1.0, 2.0], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in jobs.near_vectors(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    usable = [(i, np.array(v), label) for i, v, label in rows if i <= 200]
    for i, v, label in usable:
        near = [j for j, w, other in usable if j != i and other == label and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
        assert found[i].n_links == len(near)
    for i in range(201, 207):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
