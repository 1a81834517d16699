import numpy as np
import pytest

from rotorwatch.llm.html_extraction import TreeModel
from rotorwatch.llm.html_starter import starter_tree_model
from rotorwatch.llm.pii_model import SpanModel
from rotorwatch.llm.pii_starter import starter_span_model


def test_span_model_load_returns_latest_saved_model(spark, tmp_path):
    model = starter_span_model(spark)
    SpanModel((0.0,), 1.0, 0.0).save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    assert SpanModel.load(spark, str(tmp_path)) == model


def test_tree_model_save_load_round_trip(spark, tmp_path):
    model = starter_tree_model(spark)
    model.save(spark, str(tmp_path))
    loaded = TreeModel.load(spark, str(tmp_path))
    assert np.array_equal(loaded.weights, model.weights) and np.array_equal(
        loaded.edges, model.edges
    )


@pytest.mark.parametrize("kind", [SpanModel, TreeModel])
def test_load_raises_when_model_is_missing(spark, tmp_path, kind):
    with pytest.raises(FileNotFoundError):
        kind.load(spark, str(tmp_path))
