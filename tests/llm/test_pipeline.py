"""The corpus pipeline on a small made-up corpus in which each stage has something to do."""

import random

import pytest

SYLLABLES = ["an", "the", "ing", "re", "ou", "st", "on"]


@pytest.fixture()
def text():
    rng = random.Random(4)
    return lambda n: " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def test_every_stage_takes_effect(spark, out_dir, text):
    import corpus_pipeline

    clean = [text(120) for _ in range(150)]
    item = text(30)
    leak, mail = text(60) + " " + item + " " + text(60), text(60) + " write to jo@ex.org " + text(60)
    rng = random.Random(9)
    noise = ["".join(rng.choices("qxzj#%&@09 ", k=400)) for _ in range(3)]
    texts = [*clean, clean[0], leak, mail, *noise, None, ""]
    # With one source, the mix takes every document that is left.
    rows = [(i, t, "en", "a", len(t or ""), -i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, target int")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in [*range(150), 152]], "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")

    found = corpus_pipeline.run(spark, out_dir).collect()
    kept = {r.doc_id: r.text for r in found}
    assert len(kept.keys() & set(range(150))) >= 147
    assert not kept.keys() & {150, 151, *range(153, len(texts))}
    assert kept[152] == mail.replace("jo@ex.org", "[EMAIL]")
