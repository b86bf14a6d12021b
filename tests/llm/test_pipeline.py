"""Stage-by-stage corpus pipeline tests with injected edge cases. The toxic text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from counterweight.workspace import materialize
from tests.llm.corpus import prose, table
from tests.llm.test_packing import assert_contiguous
from tests.llm.test_toxicity import abusive

COLUMNS = "doc_id long, text string, lang string, source string"


def write_data_dir(output_dir, docs_df, toxic_by_id):
    pq.write_table(docs_df.toArrow(), output_dir / "documents.parquet")
    labels = {"doc_id": list(toxic_by_id), "toxic": list(toxic_by_id.values())}
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.table(labels, schema), output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    texts = [(prose if n % 5 else abusive)(rng, 80) for n in range(300)]
    long_text = prose(rng, 9000)
    texts += [texts[1].replace(" ", "\n"), long_text, f"{long_text} again", None, ""]
    group_values = [["en", "en", "de", None], ["src0", "src12", None]]
    rows = [(n, text, *map(rng.choice, group_values)) for n, text in enumerate(texts)]
    docs_df = table(spark, [*rows, rows[2], (None, "no id", None, None)], COLUMNS)
    toxic_by_id = {n: int(n % 5 == 0) for n in range(200)}
    return write_data_dir(tmp_path_factory.mktemp("corpus"), docs_df, toxic_by_id)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.toPandas().fillna({"doc_id": -1}))
    non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = stage_outputs

    assert all(list(output_df) == input_columns for output_df in stage_outputs[:-1])
    non_toxic_ids = [-1, *(n for n in range(300) if n % 5)]
    assert sorted(non_toxic_df.doc_id) == sorted(
        [*non_toxic_ids, 2, 300, 301, 302, 303, 304]
    )
    assert sorted(exact_deduped_df.doc_id) == [*non_toxic_ids, 301, 302, 303]
    assert sorted(near_deduped_df.doc_id) == [*non_toxic_ids, 301, 303]
    assert set(mixed_df.doc_id) < set(near_deduped_df.doc_id)
    assert mixed_df.doc_id.value_counts().max() == 2
    assert sorted(packed_df.query("piece == 0").doc_id) == sorted(mixed_df.doc_id)
    assert_contiguous(packed_df, 2048)
    assert corpus_pipeline.run(spark, data_dir).exceptAll(docs_df).isEmpty()


def test_handles_empty_corpus(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, table(spark, [], COLUMNS), {})
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
