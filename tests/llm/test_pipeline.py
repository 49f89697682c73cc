"""The corpus pipeline from end to end on made-up documents with one reason to go each."""

import random
import tempfile

import corpus_pipeline


def test_each_stage_does_its_work(spark):
    rng = random.Random(12)
    good, bad = [f"fine{i}" for i in range(300)], [f"junk{i}" for i in range(40)]
    texts = {i: " ".join(rng.choice(good) for _ in range(rng.randint(30, 60))) for i in range(120)}
    texts |= {i: " ".join(rng.choice(bad) for _ in range(40)) for i in range(200, 260)}
    labels = [(i, int(i < 200), 0) for i in texts if i % 2]
    item = " ".join(rng.choice(good) for _ in range(13))
    texts |= {300: texts[4], 301: texts[6] + " fine1", 302: " ".join(rng.choice(good) for _ in range(45)) + f" {item}", 303: texts[204]}
    work = tempfile.mkdtemp()
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", "web" if i % 5 else "books", len(t)) for i, t in texts.items()],
                                           "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{work}/{name}.parquet")
    result = corpus_pipeline.run(spark, work).collect()
    kept = {r.doc_id for r in result}
    # Junk goes, then near copies, of which the first stays, then 302 for its benchmark item.
    assert kept == set(range(120))
    starts = sorted((r.start, r.n_tokens) for r in result)
    assert [s for s, _ in starts] == [sum(n for _, n in starts[:i]) for i in range(len(starts))]
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "n-gram Jaccard join", "benchmark decontamination", "mixing sources to target weights", "token-ID output"]
