"""Feature counts of texts made up for the tests."""

from __future__ import annotations

import pyarrow as pa

from tenantlens.llm import quality_votes


def test_all_of_a_long_word_has_a_shape():
    same = "x" * 60
    found = quality_votes.counts(pa.array([same + "$1" * 30 + "A-" * 20, same, "short one", same + "$1" * 30 + " " + "A-" * 20]))
    shapes = found[:, :quality_votes.SHAPES]
    assert shapes.sum(axis=1).tolist() == [3, 1, 2, 3]
    assert (shapes[0] == shapes[3]).all()
