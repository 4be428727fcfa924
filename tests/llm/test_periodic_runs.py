import random

import numpy as np
import pytest

from roomflow.llm.periodic_runs import find_runs


def runs_by_definition(words):
    """Every stretch with its smallest period, tried one by one."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            smaller = any(all(words[i] == words[i - q] for i in range(start + q, stop)) for q in range(1, period))
            if stop - start >= max(6, 4 * period) and not smaller:
                found.add((start, stop - start, period))
            start = max(start + 1, stop - period)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed_by_definition(words):
    dropped = {i for start, length, period in runs_by_definition(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_the_definition(letters):
    pick = random.Random(letters)
    for _ in range(150):
        words = [pick.randrange(letters) for _ in range(pick.randrange(0, 40))]
        for _ in range(pick.randrange(3)):
            block = [pick.randrange(letters) for _ in range(pick.randint(1, 9))]
            at = pick.randint(0, len(words))
            words[at:at] = (block * 8)[:pick.randint(1, 8 * len(block))]
        assert list(map(tuple, find_runs(np.array(words, np.int64)).tolist())) == runs_by_definition(words)


def test_too_few_periods_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.array([1, 1, 1]), min_periods=2)
