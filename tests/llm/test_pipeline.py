"""The whole corpus pipeline on a small table; all texts are made up for the test."""

import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from inkflow.llm.queries import END_ID, vocabulary_text
from inkflow.session import materialize

WORDS = {"en": "the and of with thing other water house green night".split(), "de": "der und nicht über schön einer wasser haus grün nacht".split()}


def text_of(rng, lang, words=60):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(words))


def test_every_stage_acts_on_what_the_one_before_kept(spark, scratch):
    rng = random.Random(21)
    texts = {i: text_of(rng, ("en", "de")[i % 2]) for i in range(120)}
    item = text_of(rng, "en", 20)
    unreadable = {200: None, 201: "", 202: "12 34 !!"}
    copies = {300: texts[4], 301: texts[4], 302: texts[7] + " ende", 303: "so " + texts[9]}
    leaked = {400: texts[0][:200] + " " + item + " " + texts[1][:200], 401: item}
    rows = [(i, text, ("en", "de")[i % 2] if i < 200 else None, "abc"[i % 3] if i % 7 else None, len(text or ""))
            for i, text in (texts | unreadable | copies | leaked).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")

    kept, documents = {}, spark.read.parquet(scratch + "/documents.parquet")
    columns = documents.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = materialize(stage(spark, documents, scratch))
        assert documents.columns == columns
        kept[name] = Counter(r["doc_id"] for r in documents.collect())
    assert set(kept["known languages"]) == set(texts | copies | leaked)
    assert kept["distinct documents"] == Counter([*texts, *leaked])
    assert kept["clean documents"] == Counter([*texts])
    assert set(kept["weighted documents"]) <= set(texts) and max(kept["weighted documents"].values()) <= 3
    assert 0.9 * len(texts) < kept["weighted documents"].total() < 1.1 * len(texts)

    # The token files hold every document that the mix took, as often as it did and one after the other.
    tokenizer, start = Tokenizer.from_str(vocabulary_text()), 0
    for row in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: r["start"]):
        ids = np.array([*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, END_ID], dtype="<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        kept["weighted documents"][row["doc_id"]] -= 1
    assert not any(kept["weighted documents"].values())
