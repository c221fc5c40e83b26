"""The cleaning pipeline over small made-up documents, each with one thing to find."""

import random

import corpus_pipeline


def test_each_stage_takes_what_it_is_for(spark, tmp_path):
    rng = random.Random(13)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(2000)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))
    passage, item = prose(80), prose(30)
    texts = {i: prose(120) for i in range(60)}
    texts |= {60: "word", 61: None, 62: texts[0], 63: texts[1].replace(texts[1].split()[60], "other"),
              64: prose(60) + " " + passage, 65: prose(60) + " " + passage + " " + prose(60),
              66: prose(50) + " " + item + " " + prose(50)}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1 if i < 60 else 0, 0) for i in texts], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        # Judged on its own: each stage gets all documents with a text.
        out = stage(spark, docs.where("text IS NOT NULL"), str(tmp_path))
        left[name] = {r["doc_id"]: r for r in out.collect()}
        if name != "packing":
            assert out.columns == docs.columns
    assert 60 not in left["quality"]
    near = left["near_duplicates"]
    assert len({0, 62} & set(near)) == len({1, 63} & set(near)) == 1 and set(range(2, 60)) <= set(near)
    cut = left["repeated_passages"]
    assert passage in cut[64]["text"] and passage[20:] not in cut[65]["text"] and 62 not in cut
    assert cut[2]["text"] == texts[2] and cut[65]["n_chars"] == len(cut[65]["text"])
    assert set(texts) - set(left["decontamination"]) == {61, 66}
    assert set(left["packing"]) == set(texts) - {61}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and not {60, 61, 62, 66} & {r["doc_id"] for r in packed}
