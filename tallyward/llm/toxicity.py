"""Toxicity scoring: gradient-boosted trees over a few dense text features.

A lexicon of word beginnings that mark toxic texts is learnt from labelled rows.  Texts become
a short vector: lexicon densities, how often a second-person word stands near a lexicon hit, and the
rates of capitals, punctuation and obfuscated words.  Boosted trees score the vector, and an isotonic fit
on rows the trees have not seen turns the score into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.frames import durable, labelled_sample, other_columns
from tallyward.llm.language_id import fold
from tallyward.sources.tables import read_table

PER_LABEL = 6_000
"""Labelled rows of each class that training reads at most (about)."""
LEXICON_SIZE = 4_000
"""Most telling word beginnings kept."""
MIN_EVIDENCE = 20.0
"""Log-likelihood ratio a word beginning needs, far above what chance gives among millions."""
MIN_ODDS = math.log(8)
"""A word beginning must be this much (log) likelier in toxic texts than in others."""
PREFIXES = (4, 5, 6)
REJECT_AT = 0.7
OUTPUT = ["score", "predicted"]

WORD = re.compile(r"[^\W\d_]+")
SECOND_PERSON = re.compile(r"\b(?:you|your|yours|u|ur|tu|toi|te|vous|votre|du|dich|dir|dein|ihr|usted|ti|tus?)\b")
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!|]+[^\W\d_]")
NEAR = 40
"""Characters around a lexicon hit within which a second-person word counts."""
FEATURES = ["hits", "hit_rate", "strongest", "strength_rate", "second_person_near", "capitals", "exclamations",
            "punctuation", "obfuscated", "length"]


class ToxicityModel(NamedTuple):
    """``trees`` and ``calibration`` are None where the labels had one class only."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def beginnings(text: str) -> set[str]:
    """Distinct whole words (ending in a space) and word beginnings of a text."""
    words = set(WORD.findall(text.lower()))
    return {w[:k] for w in words for k in PREFIXES if len(w) >= k} | {f"{w} " for w in words}


def log_likelihood_ratio(a: int, total_a: int, b: int, total_b: int) -> float:
    """Evidence that a term's document rates differ between two classes."""
    rate, score = (a + b) / (total_a + total_b), 0.0
    for n, total in ((a, total_a), (b, total_b)):
        for seen, expected in ((n, total * rate), (total - n, total * (1 - rate))):
            score += 2 * seen * math.log(seen / expected) if seen else 0.0
    return score


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Word beginnings of toxic texts with their log odds, from ``toxic, text`` rows.

    Document counts are added up by Spark.  Only beginnings with enough evidence reach the
    driver, :data:`LEXICON_SIZE` at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[toxic].update(beginnings(text))
            for toxic in (0, 1):
                yield pa.RecordBatch.from_pydict({
                    "term": pa.array(seen[toxic].keys(), pa.string()),
                    "clean": pa.array([0 if toxic else n for n in seen[toxic].values()], pa.int64()),
                    "toxic": pa.array([n if toxic else 0 for n in seen[toxic].values()], pa.int64())})

    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    likely = (rows.select("toxic", "text").mapInArrow(count, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where((F.col("toxic") > 2) & (odds > MIN_ODDS))
              .orderBy(F.desc("toxic"), "term").limit(LEXICON_SIZE * 5).withColumn("odds", odds).collect())
    strong = [(log_likelihood_ratio(r["toxic"], toxic, r["clean"], clean), r["term"], r["odds"]) for r in likely]
    return {term: odds for evidence, term, odds in sorted(strong, reverse=True)[:LEXICON_SIZE]
            if evidence >= MIN_EVIDENCE}


def finder(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, odds in lexicon.items():
        found.add_word(term, (len(term), odds))
    found.make_automaton()
    return found


def features(text: str, lexicon: ahocorasick.Automaton) -> list[float]:
    """The :data:`FEATURES` of one whole text."""
    lower, hits = text.lower(), {}
    spaced = re.sub(r"[\W\d_]", " ", lower) + " "
    if len(lexicon):
        for end, (length, odds) in lexicon.iter(spaced):
            start = end - length + 1
            if start == 0 or spaced[start - 1] == " ":
                hits[start] = max(odds, hits.get(start, 0.0))
    chars = max(1, len(text))
    near = sum(bool(SECOND_PERSON.search(lower, max(0, at - NEAR), at + NEAR)) for at in hits)
    return [float(len(hits)), 1000 * len(hits) / chars, max(hits.values(), default=0.0),
            1000 * sum(hits.values()) / chars, near / max(1, len(hits)),
            sum(map(str.isupper, text)) / chars, 1000 * text.count("!") / chars,
            sum(map(text.count, ",.;:?!\"'")) / chars, 1000 * len(OBFUSCATED.findall(text)) / chars,
            math.log1p(len(text))]


def with_features(df: DataFrame, text: str, lexicon: dict[str, float], kept: list[str]) -> DataFrame:
    """The ``kept`` columns and ``_features``, the feature vector of ``text`` (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = finder(shared.value)
        for batch in batches:
            rows = [features(t or "", automaton) for t in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                             names=[*kept, "_features"])

    schema = df.select(*kept, F.lit(None).cast("array<double>").alias("_features")).schema
    rows = df.select(*kept, F.col(text).alias("_scored_text")).mapInArrow(measure, schema)
    return rows.withColumn("_features", array_to_vector("_features"))


def fit_toxicity(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_label: int = PER_LABEL) -> ToxicityModel:
    """Learn from the texts of ``df`` that ``labels`` marks as 0 or 1; null texts count as empty.

    ``labels`` has ``key`` and ``label``; a key with both labels is toxic.  About ``per_label`` keys of a class are picked
    by their hash and broadcast, so only their texts leave the scan; rows that repeat a key count once.  A quarter
    calibrates the score and teaches neither the lexicon nor the trees, unless that would leave
    either part without one of the classes.  With labels of one class, or none, every text later gets the
    share of toxic labels.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")) \
        .agg(F.max(label).cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    base = counts.get(1, 0) / max(1, sum(counts.values()))
    picked = labelled_sample(known, "_key", "toxic", per_label)
    texts = df.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text"))
    calibrating = F.pmod(F.xxhash64("_key", F.lit("calibrate")), F.lit(4)) == 0
    rows = durable(texts.join(F.broadcast(picked), "_key").groupBy("_key", "toxic").agg(F.min("text").alias("text"))
                   .withColumn("calibrates", calibrating))
    parts = {tuple(r) for r in rows.select("calibrates", "toxic").distinct().collect()}
    if len({toxic for _, toxic in parts}) < 2:
        return ToxicityModel({}, None, None, base)
    split = len(parts) == 4
    learning = rows.where("NOT calibrates") if split else rows
    lexicon = learn_lexicon(learning)
    weight = F.when(F.col("toxic") == 1, counts[1] / min(counts[1], per_label)) \
        .otherwise(counts[0] / min(counts[0], per_label))
    vectors = durable(with_features(rows.withColumn("_weight", weight), "text", lexicon,
                                    ["calibrates", "toxic", "_weight"]))
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", weightCol="_weight", maxIter=12, maxDepth=3,
                          stepSize=0.3, seed=1).fit(vectors.where("NOT calibrates") if split else vectors)
    unseen = raw_scores(trees, vectors.where("calibrates") if split else vectors)
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", weightCol="_weight",
                                     predictionCol="score").fit(unseen)
    return ToxicityModel(lexicon, trees, calibration, base)


def raw_scores(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    trees = trees.setRawPredictionCol("").setPredictionCol("").setProbabilityCol("_probability")
    return trees.transform(vectors).withColumn("_raw", vector_to_array("_probability")[1])


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability of a toxic text, and ``predicted`` (1 from 0.7 on).

    Only the text is read, and all of it.  Null texts score like empty ones.  Columns of ``df``
    named like an output are replaced; repeated rows get equal scores.
    """
    kept = other_columns(df, OUTPUT)
    if model.trees is None:
        scored = df.select(*kept, F.lit(model.base_rate).alias("score"))
    else:
        scored = model.calibration.transform(raw_scores(model.trees, with_features(df, text, model.lexicon, kept)))
    probability = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    return scored.select(*kept, probability.alias("score"), (probability >= REJECT_AT).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of three is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit_toxicity(documents, labels.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return score_toxicity(rows, model).select("doc_id", "held_out", *OUTPUT)
