"""The pipeline on documents made up for the test: what goes, what stays, and the ids at the end."""

import random

import corpus_pipeline
from cardrisk.llm.jobs import piece_model
from cardrisk.llm.pieces import loaded


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice(["ing", "er", "on"]) + rng.choice("xyzuvw") * 2 for _ in range(n))
    rows = [(i, text(60) + "\nSubscribe to our letter\n" + text(30), "en", f"s{i % 3}", 1) for i in range(40)]
    rows += [(100, rows[5][1] + " more", "en", "s0", 1), (101, "#$% " * 60, "en", "s0", 1), (102, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in got}
    assert ids <= set(range(40)) and len(ids) > 25
    texts = {r.doc_id: loaded(piece_model(None)).decode(r.token_ids) for r in got}
    whole = {i for i in ids if texts[i] == rows[i][1]}
    assert whole <= {min(ids)}  # only the first document keeps the shared line
    assert all(texts[i] == rows[i][1].replace("\nSubscribe to our letter", "") for i in ids - whole)


def test_one_of_many_copies_stays_whole(spark):
    words = lambda k: " ".join(f"word{k}x{i}" for i in range(40))
    copied = words(1) + "\n\n" + words(2)
    rows = [(i, copied) for i in range(20, 35)] + [(50, copied + "\n" + words(3)), (51, words(4)), (52, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.unshared_lines(spark, docs, "").collect()
    assert {r.doc_id: r.text.strip() for r in left} == {20: copied, 50: words(3), 51: words(4), 52: ""}
