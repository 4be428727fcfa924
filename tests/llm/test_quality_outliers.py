import random
import re
from collections import Counter

import pytest

from roomflow.llm.quality_outliers import chi_square_quantile, chi_square_tail, judge_texts

DOCS = "doc_id long, text string, lang string, source string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed)


def test_chi_square():
    assert chi_square_tail(9.488, 4) == pytest.approx(0.05, abs=1e-4)
    assert chi_square_quantile(0.05, 4) == pytest.approx(9.488, abs=1e-3)
