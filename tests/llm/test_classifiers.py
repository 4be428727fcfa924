import os
import random

import numpy as np
import pytest

from roomflow.llm.language_id import fit_languages, identify_language
from roomflow.llm.quality_classifier import fit_quality, logistic_curve, score_quality

# Made-up words by which the tests tell two languages apart.
SYLLABLES = {"xa": ["ka", "lo", "mi", "tu", "ne"], "yo": ["schr", "ü", "pf", "ein", "ung"]}


def text_in(language, pick, words=60):
    return " ".join("".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4))) for _ in range(words))


def test_logistic_curve_is_calibrated():
    rng = np.random.default_rng(0)
    x = rng.normal(0, 0.05, 20_000)
    y = (rng.random(20_000) < 1 / (1 + np.exp(-(0.5 - 30 * x)))).astype(int)
    intercept, slope = logistic_curve(x, y, np.ones(len(x)))
    assert intercept == pytest.approx(0.5, abs=0.1) and slope == pytest.approx(-30, rel=0.1)
