"""Vector codes against plain integer k-means on all distances."""

from __future__ import annotations

import numpy as np
import pytest

from threadcluster.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


@pytest.mark.parametrize("count, spread", [(700, 0.2), (700, 0.004), (20, 0.2)])
def test_codes_equal_plain_means(spark, count, spread):
    rng = np.random.default_rng(count)
    vectors = rng.normal(scale=spread, size=(count, 48)).astype(np.float32)  # a small spread gives many ties
    vectors[5] = vectors[3]
    labels = [None if n % 7 == 0 else n % 3 for n in range(count)]
    rows = [(n * 3, v.tolist(), labels[n], "x") for n, v in enumerate(vectors)]
    odd = [(1, None, 1, "x"), (2, [None] * 48, 1, "x"), (4, [float("nan")] * 48, 1, "x"), (5, [float("inf")] * 48, 1, "x"),
           (7, [], 1, "x"), (8, [1.0] * 5, 1, "x"), (5000, [1.0] * 16, 1, "x")]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3)
    codes, codebooks = vector_codes.compress_vectors(table)
    found = {r["vec_id"]: r for r in vector_codes.add_label_errors(codes).collect()}

    whole = np.floor(vectors.astype(float) * 256).astype(int).reshape(count, 16, 3)
    want = whole[:64].transpose(1, 0, 2).copy()
    for step in range(3):
        far = ((whole[:, :, None] - want) ** 2).sum(3)
        nearest = far.argmin(2)
        for part, entry in np.ndindex(*want.shape[:2]) if step < 2 else ():
            if (own := nearest[:, part] == entry).any():
                want[part, entry] = whole[own, part].sum(0) // own.sum()
    assert (codebooks == want).all()
    errors = far.min(2).sum(1)
    assert len(found) == count
    for n in range(count):
        row = found[3 * n]
        assert (row["code"], row["error"]) == (nearest[n].astype(np.uint8).tobytes().hex(), errors[n])
        assert row["label_error"] == sum(e for e, label in zip(errors, labels) if label == labels[n])
    for row in vector_codes.decode_vectors(codes, codebooks).limit(5).collect():
        assert ((np.floor(np.array(row["embedding"]) * 256) - whole[row["vec_id"] // 3].ravel()) ** 2).sum() == row["error"]


def test_no_vectors(spark):
    codes, codebooks = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert vector_codes.add_label_errors(codes).count() == codebooks.size == 0
