import random
import re

import numpy as np
import pytest

from roomflow.llm import phrase_index
from roomflow.llm.phrase_index import build_index, contamination

ITEMS = "item_id long, text string"


def test_rarest_word_leads():
    places = [np.arange(1000), np.array([17, 500])]
    starts, exact = phrase_index.window_starts(np.array([0, 0, 1]), places, 0)
    assert starts.tolist() == [15, 498] and exact.all()
