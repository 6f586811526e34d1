"""The digests that queries derive from operators. All data are made up."""

import hashlib

from arbor.llm import queries


def test_personal_data_digest(spark, tmp_path):
    text = "a@b.example or 10.0.0.1"
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    spans = "email:0:11,ip:15:23"
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone, got[1].spans) == (1, 1, 0, 0, spans)
    assert got[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
