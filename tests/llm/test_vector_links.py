"""Vector groups against all cosines."""

import numpy as np
import pytest

from growthkit.llm.vector_links import near_vector_groups
from tests.llm.helpers import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


@pytest.mark.parametrize("list_size,block", [(1024, 2048), (15, 2048), (200, 40)])
def test_groups_equal_all_cosines(spark, list_size, block):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    noise = rng.choice([0.0, 0.03, 0.05, 0.08], size=1500)[:, None]
    vectors = (centres[rng.integers(0, 60, 1500)] + noise * rng.normal(size=(1500, 16))).astype(np.float32)
    labels = rng.integers(0, 3, 1500)
    ids = rng.permutation(5000)[:1500].tolist()
    rows = [(i, v.tolist(), int(y), "clash") for i, v, y in zip(ids, vectors, labels)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(6000 + k, v, 1, None) for k, v in enumerate(odd)] + [(7000, vectors[0].tolist(), None, None)]

    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    least = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    want = {(i, int(n), least[i], least[i] == i) for i, n in zip(ids, near.sum(axis=1))}
    want |= {(i, 0, i, True) for i in [*range(6000, 6006), 7000]}

    got = near_vector_groups(spark.createDataFrame(rows, SCHEMA), list_size=list_size, block=block).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == want


def test_empty_tables(spark):
    rows = [(1, None, 1, None)]
    assert [tuple(r) for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, 0, 1, True)]
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labels_of_any_type(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.0], "a"), (3, [1.0, 0.0], "b"), (4, [1.0, 0.01], "a")]
    for kind, label in (("string", str), ("long", lambda x: ord(x) << 40)):
        table = spark.createDataFrame([(i, v, label(x)) for i, v, x in rows], f"vec_id long, embedding array<double>, label {kind}")
        got = sorted((r.vec_id, r.n_links, r.component_id) for r in near_vector_groups(table).collect())
        assert got == [(1, 2, 1), (2, 2, 1), (3, 0, 3), (4, 2, 1)]
