import os
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from promptmill.llm import corpus
from promptmill.llm.packing import DEFAULT_TOKENIZER
from tests.llm.texts import documents, replace_words, generate_text


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(n, 150) for n in range(40)]
    # Synthetic low-quality texts, duplicates, a leaked benchmark item and a secret.
    junk_texts = [generate_text(n, 100).replace(" ", "### ") for n in range(100, 120)]
    benchmark_item = generate_text(200, 25)
    secret_template = (
        f'{generate_text(202, 150)} token = "{{}}" {generate_text(203, 150)}'
    )
    texts = [
        *clean_texts,
        *junk_texts,
        clean_texts[0],
        replace_words(clean_texts[1], 70),
        f"{generate_text(201, 150)} {benchmark_item}",
        None,
    ]
    texts.append(secret_template.format("q7ZxK2mVd9Rf"))
    docs = documents(spark, texts).selectExpr(
        "*", "'web' source", "length(text) n_chars"
    )
    labels = spark.range(10, 55).selectExpr("id doc_id", "int(id < 40) quality")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents(spark, [benchmark_item]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == {
        **dict(enumerate(clean_texts)),
        len(texts) - 1: secret_template.format("[SECRET]"),
    }


def test_drop_documents_uses_shuffle_join_above_broadcast_limit(
    spark, monkeypatch, split_hot_groups
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 1)
    docs = documents(spark, ["a", "b", None, "a"])
    filtered_df = corpus.drop_documents(
        docs, corpus.select_texts(docs).filter("doc_id IN (0, 2)")
    )
    assert sorted(filtered_df.collect()) == [(1, "b"), (3, "a")]
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
