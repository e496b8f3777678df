import numpy as np

from cohortforge.llm import permutation_index


def test_many_copies_of_a_vector_hide_no_neighbours(spark):
    """A third of the rows are copies, more than the share that is ranked exactly."""
    rng = np.random.default_rng(3)
    data = rng.normal(size=(10, 32))[rng.integers(0, 10, 12_000)] + rng.normal(size=(12_000, 32))
    data = (data / np.linalg.norm(data, axis=1)[:, None]).astype(np.float32)
    data[rng.permutation(12_000)[:4_000]] = data[0]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<float>")
    copies = np.nonzero((data == data[0]).all(axis=1))[0]
    asked = [*range(1, 12_000, 100), int(copies[3]), int(copies[-1])]
    found = {}
    for r in permutation_index.nearest_neighbours(table, table.where(table.vec_id.isin(asked))).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    data, recall = data.astype(float), []
    for query in asked:
        score = np.einsum("ij,j->i", data, data[query])
        best = [i for i in np.lexsort((np.arange(12_000), -score)) if i != query][:20]
        recall.append(len(set(best) & set(found[query])) / 20)
        if query in copies:
            assert found[query] == best
    assert len(found) == len(asked) and np.mean(recall) >= 0.9
