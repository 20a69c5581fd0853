"""The next row's value, across ranges of keys."""

import random

import pytest

from orderflow.llm import neighbours


@pytest.mark.parametrize("per_range", [2_000, 3])
def test_next_row(make_docs, monkeypatch, per_range):
    monkeypatch.setattr(neighbours, "_ROWS_PER_RANGE", per_range)
    draw = random.Random(per_range)
    for keys in ([], [5], [7, 3], draw.sample(range(-10**15, 10**15), 60), [None, *range(40, 0, -1)]):
        rows = [(key, f"text of {key}") for key in keys]
        found = neighbours.with_next(make_docs(rows), "doc_id", "text", "following")
        assert found.columns == [*make_docs([]).columns, "following"]
        ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
        expected = {key: ordered[(i + 1) % len(rows)][1] for i, (key, _) in enumerate(ordered)}
        assert {r["doc_id"]: r["following"] for r in found.collect()} == expected
