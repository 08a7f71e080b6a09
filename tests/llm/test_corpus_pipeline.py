"""The corpus pipeline on rows without an id and rows that share one. All texts and credentials are made up for the test."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_every_row_is_judged_by_its_own_text(spark, tmp_path):
    rng = random.Random(6)

    def text(*more):
        return " ".join([*rng.choices([f"w{c}{d}" for c in "abcdefgh" for d in "klmnopqrst"], k=60), *more])

    clean = [text() for _ in range(200)]
    toxic = [text(*["zorgish", "grubnix"] * 5) for _ in range(60)]
    labelled = [(i, t) for i, t in enumerate(clean[:140] + toxic[:50])]
    passage = " ".join(clean[0].split()[:30])
    rows = labelled + [
        (None, toxic[50]), (None, clean[150]), (None, clean[150]), (None, text("password=abcd1234efgh")),
        (900, toxic[51]), (900, clean[151]), (901, clean[152]), (901, clean[152]), (902, clean[152]), (902, clean[153]),
        (None, f"{clean[154]} {passage}"), (None, None),
    ]
    spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int("zorgish" in t)) for i, t in labelled]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        assert docs.columns == list(pipeline.COLUMNS)
    out = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is None or r.doc_id >= 900]
    secret = rows[len(labelled) + 3][1].replace("password=abcd1234efgh", "[secret]")
    want = [(None, clean[150]), (None, secret), (900, clean[151]), (901, clean[152]), (902, clean[153]), (None, clean[154]), (None, None)]
    assert sorted(out, key=str) == sorted(want, key=str)
    assert docs.count() == 140 + len(want)
