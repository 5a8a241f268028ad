"""All stages of the corpus pipeline over one small table."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from tabsift.llm import packing


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(8)
    stock = ["".join(rng.choices("abdegiklmnorstu", k=rng.randint(3, 8))) for _ in range(2000)]
    text = lambda n: " ".join(rng.choices(stock, k=n))
    clean = {k: text(80) for k in range(1, 121)}
    item = text(40)
    # Made up: a near copy, a leaked benchmark item, personal data, a document that repeats itself, a short one.
    odd = {
        200: clean[1] + " more", 201: f"{text(20)} {item} {text(20)}", 202: f"{text(80)} jo.miller@mail.example.org",
        203: " ".join([text(8)] * 12), 204: "too short", 205: None, 206: "",
    }
    docs = spark.createDataFrame(
        [(k, t, "en", "web", len(t or "")) for k, t in (clean | odd).items()],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(1, 60)] + [(203, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    made = corpus_pipeline.run(spark, scratch)
    pieces = made.collect()
    kept = {p.doc_id for p in pieces}
    assert kept >= {*clean} - {1} and kept - {*clean} <= {200, 202}
    assert 202 in kept and len(kept & {1, 200}) == 1
    lengths = {p.doc_id: p.length for p in pieces}
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    assert all(lengths[k] == len(tokenizer.encode(clean[k], add_special_tokens=False).ids) + 1 for k in kept & {*clean})
    for sequence in {p.sequence_id for p in pieces}:
        places = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert all(at == sum(n for _, n in places[:k]) for k, (at, _) in enumerate(places)) and sum(n for _, n in places) <= 2048
