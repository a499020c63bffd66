"""Every stage of the corpus pipeline on made-up documents with nulls, repeats and clashing columns."""

import random

import corpus_pipeline
import pyarrow as pa
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, predicted string, Lang_Pred string"
WORDS = ["the", "river", "keeps", "moving", "slowly", "past", "old", "stone", "houses", "where", "people", "still", "sell",
         "bread", "every", "morning", "before", "sunrise", "while", "children", "walk", "to", "school", "along", "water"]


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), 7.5, "mine", "own") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, size=60):
    return " ".join(rng.choices(WORDS, k=size))


@pytest.fixture()
def folder(spark, scratch):
    rng = random.Random(12)
    texts = [prose(rng) for _ in range(60)]
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(WORDS[:14])), (2, None)], "item_id long, text string") \
        .write.parquet(f"{scratch}/benchmark.parquet")
    documents(spark, [*texts, texts[0], None, ""]).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def kept(result, docs):
    """Ids that are left; all columns must be as they were."""
    assert result.schema.simpleString() == docs.schema.simpleString()
    assert result.exceptAll(docs).count() == 0
    return sorted(r.doc_id for r in result.collect())


def test_language_stage(spark, folder):
    rng = random.Random(13)
    noise = " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(40))
    texts = [prose(rng) for _ in range(40)] + [None, "", "12 ?!", noise]
    labelled = documents(spark, texts[:-1]).unionByName(documents(spark, texts, None).where("doc_id = 43"))
    assert kept(corpus_pipeline.known_language(spark, labelled, folder), labelled) == list(range(40))
    unlabelled = documents(spark, texts, None)
    assert kept(corpus_pipeline.known_language(spark, unlabelled, folder), unlabelled) == [*range(40), 43]
    assert corpus_pipeline.known_language(spark, labelled.limit(0), folder).count() == 0


def test_toxicity_stage(spark, folder):
    rng = random.Random(14)
    texts = [prose(rng) + (" you filthy scumbag, you filthy idiot!" if i % 2 else "") for i in range(60)]
    docs = documents(spark, [*texts, None, ""])
    left = kept(corpus_pipeline.not_toxic(spark, docs, folder), docs)
    assert set(range(0, 60, 2)) | {60, 61} <= set(left) and len(left) < 40
    assert corpus_pipeline.not_toxic(spark, docs.limit(0), folder).count() == 0


def test_near_duplicate_stage(spark, folder):
    rng = random.Random(15)
    one, two = prose(rng), prose(rng)
    docs = documents(spark, [one, two, one, one + " again", None, None, ""])
    assert kept(corpus_pipeline.one_of_each(spark, docs, folder), docs) == [0, 1, 4, 5, 6]
    assert corpus_pipeline.one_of_each(spark, docs.limit(0), folder).count() == 0


def test_benchmark_stage(spark, folder):
    docs = documents(spark, ["so " + " ".join(WORDS[:14]).upper() + ".", " ".join(reversed(WORDS)), None, ""])
    assert kept(corpus_pipeline.without_benchmark(spark, docs, folder), docs) == [1, 2, 3]
    assert corpus_pipeline.without_benchmark(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "toxicity", "near_duplicates", "decontamination",
                                                            "packing"]
    assert ids and ids <= set(range(60))


def test_long_texts_reach_python_in_small_batches(spark, folder, monkeypatch):
    def batch_sizes(docs):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")

    docs = documents(spark, ["word " * 20_000] * 200).coalesce(1)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert max(r.size for r in batch_sizes(docs).collect()) > 16e6
    monkeypatch.setattr(corpus_pipeline, "pack", batch_sizes)
    sizes = [r.size for r in corpus_pipeline.packed(spark, docs, folder).collect()]
    assert sum(sizes) > 16e6 and max(sizes) < 6e6
