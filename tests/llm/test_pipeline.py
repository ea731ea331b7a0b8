"""The whole corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline


def test_which_documents_are_packed(spark, scratch):
    rng = random.Random(6)
    text = lambda n=90: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    lines = lambda: "\n".join(text(30) for _ in range(3))
    copied, near = lines(), text(200)
    edited = near.split()
    edited[100] = "changed"
    texts = {1: lines() + " ", 2: copied, 3: copied, 4: near, 5: " ".join(edited), 6: "too short", 7: None, 8: text() + "  ",
             9: "Write to a.b@mail.example.com " + text(), 10: " ", 11: copied + "\n" + text(60)}
    folder = f"{scratch}/pipeline"
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, ([1, 2, 3, 4, 5, 8, 9, 11], [1, 2, 4, 8, 9, 11], [1, 2, 4, 8, 9, 11])):
        docs = stage(spark, docs, folder)
        assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == expected
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {1, 2, 4, 8, 9, 11}
