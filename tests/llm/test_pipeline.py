"""Tests for the corpus pipeline stages on synthetic documents, edge cases and empty input."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from batledger.llm.units import get_tokenizer_path
from tests.llm.texts import (
    assert_passes_columns_through,
    make_documents_df,
    assign_ids,
    edge_case_documents,
    generate_text,
)

# The email address and low-quality text are synthetic test data.
PLANTED_TEXTS = {
    300: generate_text(1, 61),
    301: generate_text(2, 62) + " more",
    302: f"{generate_text(302, 80)}<{generate_text(999, 70)}>{generate_text(303, 80)}",
    303: f"{generate_text(304, 80)}[{generate_text(999, 70)}]{generate_text(305, 80)}",
    304: f"{generate_text(306, 80)} ana@example.com {generate_text(307, 80)}",
}
TEXTS = [
    generate_text(i, 60 + i).replace(" ", " ### " if i % 4 == 0 else " ")
    for i in range(120)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(spark, [*assign_ids(TEXTS), *PLANTED_TEXTS.items()])
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(100)], ["doc_id", "quality"]
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_applies_all_stages_end_to_end(spark, folder):
    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == {
        **{i: text for i, text in enumerate(TEXTS) if i % 4},
        302: f"{generate_text(302, 80)}<>{generate_text(303, 80)}",
        303: f"{generate_text(304, 80)}[]{generate_text(305, 80)}",
        304: f"{generate_text(306, 80)} [EMAIL] {generate_text(307, 80)}",
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, no_documents, name, stage
):
    docs_df = make_documents_df(spark, edge_case_documents())
    result_df = stage(spark, docs_df, folder)
    empty_result_df = stage(spark, no_documents, folder)
    assert {-6, -9, None, 2**63 - 1} <= {row.doc_id for row in result_df.collect()}
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])
    if name != "packing":
        assert_passes_columns_through(result_df, docs_df)
