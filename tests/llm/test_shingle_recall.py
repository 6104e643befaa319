"""How surely two sets that are just similar enough share a signature."""

import numpy as np
import pytest

from roadlake.llm.shingle_join import signatures


@pytest.mark.parametrize("extra", [1, 5, 10, 11, 20, 40, 73, 150, 600])
@pytest.mark.parametrize("contained", [False, True])
@pytest.mark.parametrize("boilerplate", [False, True])
def test_pairs_at_the_limit_share_a_signature(extra, contained, boilerplate):
    """Pairs with exactly 75 % in common: both sets have features of their own, or one holds the other.

    With ``boilerplate``, almost half of the smaller set is common to very many texts.
    """
    draw = np.random.default_rng(extra)
    missed, pairs = 0, 300 if extra < 100 else 60
    for _ in range(pairs):
        both, own = draw.integers(0, 2**64, 6 * extra, np.uint64), draw.integers(0, 2**64, 2 * extra, np.uint64)
        common = np.sort(both[:len(both) * 49 // 100]) if boilerplate else np.zeros(0, np.uint64)
        one, other = (both, np.concatenate([both, own])) if contained else (np.concatenate([both, own[:extra]]), np.concatenate([both, own[extra:]]))
        missed += not len(np.intersect1d(signatures(one, common), signatures(other, common)))
    assert missed == 0
