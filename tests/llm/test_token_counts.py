"""Counts from flat files whose documents the test made, over blocks so small that documents span many."""

import random

import numpy as np
import pytest

from shipflow.llm.token_counts import token_counts


@pytest.mark.parametrize("block, id_bytes", [(8, 2), (64, 4), (1 << 20, 2)])
def test_counts_equal_what_was_written(spark, tmp_path, block, id_bytes):
    rng = random.Random(block)
    expected = {}
    for name in ("a", "b", "only_separators", "open_end", "empty"):
        sizes = {"only_separators": [0, 0, 0], "empty": []}.get(name, [rng.choice([0, 0, 1, 2, 3, 4, 9, 50]) for _ in range(60)] + [1])
        ids = [x for n in sizes for x in [*(rng.randrange(1, 300) for _ in range(n)), 0]]
        np.array(ids[: -1 if name == "open_end" else None], f"<u{id_bytes}").tofile(tmp_path / name)
        expected |= {(name, i): n for i, n in enumerate(sizes)}
    found = token_counts(spark, str(tmp_path), 0, id_bytes, block).collect()
    assert {(r.file.rpartition("/")[2], r.position): r.n_tokens for r in found} == expected
    assert len(found) == len(expected)
