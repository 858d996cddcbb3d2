"""The whole way from raw documents to training sequences, on small made-up rows."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from dinerflow.llm.tokens import tokenizer_file

# All texts and addresses in this module are made up for the tests.
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("ra", "lin", "mo", "tes")]


def prose(seed, words=120):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_documents_become_training_sequences(spark, tmp_dir):
    good = {i: prose(i) for i in range(200)}
    junk = {i: " ".join(w + "%%%" for w in prose(i).split()) for i in range(200, 300)}
    copies = {i: good[i - 300] + " more" for i in range(300, 310)}
    leaked = {310: f"{prose(310)} {prose(999, 40)}"}
    private = {311: prose(311) + " mail jo@mail.org"}
    texts = good | junk | copies | leaked | private
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_dir, "labels.parquet"))
    spark.createDataFrame([(1, prose(999, 40))], "item_id long, text string").write.parquet(os.path.join(tmp_dir, "benchmark.parquet"))

    sequences = corpus_pipeline.run(spark, tmp_dir).collect()
    tokenizer, found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), {}
    for s in sequences:
        ids = np.frombuffer(s.ids, "<u4")
        assert len(ids) <= 2048
        for doc_id, start, end in zip(s.doc_ids, s.offsets, [*s.offsets[1:], len(ids)]):
            assert ids[end - 1] == 0 and doc_id not in found
            found[doc_id] = tokenizer.decode(ids[start : end - 1].tolist())
    assert not set(found) & (set(junk) | set(copies) | set(leaked))
    assert len(found) >= 190 and all(found[i] == texts[i] for i in found if i != 311)
    assert found.get(311, "<EMAIL>").endswith("<EMAIL>")
