import numpy as np
import pytest

from jobglean.llm.resampling import (
    Features,
    ImportanceModel,
    fit_importance,
    with_importance,
)
from jobglean.llm.vector_codes import Codebooks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
)


@pytest.mark.parametrize("shape", [(3, 5, 2), (16, 0, 1)])
def test_codebooks_round_trip_exactly(spark, tmp_path, shape):
    codebooks = Codebooks(
        np.random.default_rng(1).integers(-(2**62), 2**62, shape), scale=128
    )
    codebooks.save(spark, f"{tmp_path}/codebooks")
    loaded = Codebooks.load(spark.newSession(), f"{tmp_path}/codebooks")
    assert (loaded.sha256(), loaded.entries.shape, loaded.scale) == (
        codebooks.sha256(),
        shape,
        128,
    )


def test_importance_model_round_trip_preserves_weights(spark, tmp_path):
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, prose(1, 50), prose(2, 50)])
    )
    model = fit_importance(
        docs, make_documents_df(spark, [(1, prose(1, 50))]), Features(2, 3, 97)
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = ImportanceModel.load(spark.newSession(), f"{tmp_path}/model")
    assert loaded.features == model.features
    assert collect_by_doc_id(with_importance(docs, loaded)) == collect_by_doc_id(
        with_importance(docs, model)
    )
