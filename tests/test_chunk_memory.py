"""Long bodies pass through the chunker a few at a time."""

import datetime as dt

from indicus import schemas
from indicus.plans import ingest


def test_bodies_do_not_pass_in_whole_arrow_batches(spark, tmp_path):
    row = ("d", "u", 200, "Rice. " * 600, dt.datetime(2024, 1, 1))
    fields = dict(zip(("doc_id", "txt_url", "status", "body", "fetched_at"), row))
    rows = [tuple(fields.get(name) for name in schemas.DOC_TEXTS.names)]
    spark.createDataFrame(rows, schemas.DOC_TEXTS).write.parquet(str(tmp_path / "doc_texts.parquet"))
    chunks = ingest.chunk_text(spark, str(tmp_path))
    plan = chunks._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
    assert [r.chunk_index for r in chunks.collect()] == [0, 1, 2]
