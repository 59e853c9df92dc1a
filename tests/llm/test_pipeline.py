"""The whole corpus pipeline over made-up documents, and what each stage hands on."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from tests.llm.helpers import made_up_docs


def test_pipeline_keeps_one_of_each_text_and_fills_sequences(spark, tmp_path):
    docs = made_up_docs(spark).selectExpr("*", "doc_id % 2 as kept", "'own' as Size")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    # Made-up labels: documents of a few words are bad.
    labels = docs.where("doc_id is not null").selectExpr("doc_id", "cast(n_chars > 200 as int) as quality").dropDuplicates(["doc_id"])
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    before, rows = docs, Counter(docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, str(tmp_path))
        assert after.columns == docs.columns, name
        after.write.parquet(str(tmp_path / name))
        before = spark.read.parquet(str(tmp_path / name))
        kept = Counter(before.collect())
        assert set(kept) <= set(rows), name
        if name != "mix":
            assert kept <= rows, name
        if name == "exact_copies":
            assert sorted(r.text or "" for r in kept.elements()) == sorted({r.text or "" for r in rows})
        rows = kept
    mixed = {r.doc_id for r in rows}
    assert mixed

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == mixed
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
