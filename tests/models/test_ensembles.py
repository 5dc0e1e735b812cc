from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from tablewright.models.examples import Examples
from tests.support import to_indexed_pandas


def scores(model, examples: Examples) -> np.ndarray:
    return to_indexed_pandas(
        model.score(examples.rows, "score").select("key", "score"), "key"
    ).score.to_numpy()


def test_models_are_fitted_sequentially_on_large_datasets(examples):
    assert examples.fits_at_once > 1
    assert replace(examples, size=10**12).fits_at_once == 1
