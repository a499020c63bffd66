"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every n-gram of one to four characters is hashed into a fixed number of buckets.  Training sums
bucket counts per language over all labelled rows.  The resulting matrix of log
probabilities (buckets x languages, a few MB) is broadcast, and tasks score whole Arrow batches at
once: they look up the matrix rows of the n-grams that occur and add them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.frames import labelled_sample, other_columns
from tallyward.sources.tables import read_table

ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 16
FIT_DIGITS = 3
"""Fits are counted by their value to so many decimals, so a few ten thousand counts stand for any number of texts."""
ODD_SHARE, MARGIN, SLACK = 0.01, 1.5, 20.0
"""The limit lies by the margin below the fit that all but this share of labelled texts reach.  A text of n characters may
stay below it by slack / sqrt(n), since short texts vary more."""
UNKNOWN = "und"
SEGMENT = 1 << 19
"""Characters scored at a time, which bounds a task's working memory."""
OUTPUT = ["lang_pred", "score", "plausible"]

LETTER = regex.compile(r"\p{L}")
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93],
                       dtype=np.uint64)


class LanguageModel(NamedTuple):
    """``log_prob`` has a row per bucket and a column per language; languages are equally likely.

    ``least_fit`` is the lowest mean log probability of an n-gram that texts in a learned language have.
    """

    languages: list[str]
    log_prob: np.ndarray
    least_fit: float = -np.inf


def blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as blocks of about :data:`SEGMENT` characters: ``(code points, starts, rows)``.

    ``starts`` is where each piece begins and ``rows`` the text it belongs to.  A longer text
    is cut into pieces; each repeats the first characters of the next one, so no n-gram is lost.
    """
    pieces, rows, size = [], [], 0
    for row, text in enumerate(texts):
        lower = (text or "").lower()
        for start in range(0, len(lower), SEGMENT):
            pieces.append(lower[start:start + SEGMENT + ORDERS[-1] - 1])
            rows.append(row)
            size += len(pieces[-1])
            if size >= SEGMENT:
                yield _block(pieces, rows)
                pieces, rows, size = [], [], 0
    if pieces:
        yield _block(pieces, rows)


def _block(pieces: list[str], rows: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return points, np.cumsum([0, *map(len, pieces[:-1])]), np.array(rows)


def gram_buckets(points: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram that begins at every character.

    N-grams that would leave their piece, or that the next piece of a cut text repeats, get the extra
    bucket ``1 << BUCKET_BITS``.
    """
    ends = np.append(starts[1:], len(points))
    repeated = [np.arange(s + SEGMENT, e) for s, e in zip(starts, ends, strict=True) if e - s > SEGMENT]
    for order in ORDERS:
        mixed = np.full(len(points), order, dtype=np.uint64)
        for k in range(order):
            mixed[:len(points) - k] ^= points[k:]
            mixed *= MULTIPLIERS[k]
            mixed ^= mixed >> np.uint64(29)
        found = ((mixed * MULTIPLIERS[0]) >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
        for back in range(1, order):
            found[np.maximum(ends - back, starts)] = 1 << BUCKET_BITS
        for beyond in repeated:
            found[beyond] = 1 << BUCKET_BITS
        yield found


def fit_language_model(df: DataFrame, key: str, text: str, label: str,
                       per_language: int | None = None) -> LanguageModel:
    """Learn from all rows of ``df`` that have a text and a label.

    With ``per_language``, about so many rows a language are enough, picked by a hash of ``key``.
    Bucket counts are summed by Spark; the driver receives buckets x languages numbers at most.  A second pass over the
    same rows then shows how well ordinary texts fit.
    """
    rows = df.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    if per_language is not None:
        rows = labelled_sample(rows, key, label, per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for lang in set(langs):
                total = totals.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                for points, starts, _ in blocks([t for own, t in zip(langs, texts, strict=True) if own == lang]):
                    for found in gram_buckets(points, starts):
                        total += np.bincount(found, minlength=len(total))
        for lang, total in totals.items():
            used = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()),
                                              "bucket": used.astype(np.int32), "n": total[used]})

    counts = (rows.select(F.col(label).alias("lang"), F.col(text).alias("text"))
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    column = {lang: i for i, lang in enumerate(languages)}
    table = np.ones((1 << BUCKET_BITS, len(languages)))
    table[counts["bucket"].to_numpy(), [column[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    model = LanguageModel(languages, np.log(table / table.sum(axis=0)))
    return model._replace(least_fit=_least_fit(rows, text, model))


def _least_fit(rows: DataFrame, text: str, model: LanguageModel) -> float:
    """The fit below which a text is in none of the languages, from all labelled ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(tuple(model))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"fit": text_fits(LanguageModel(*shared.value), batch.column(0).to_pylist())[1]})

    fits = rows.where(F.col(text).rlike(r"\p{L}")).select(F.col(text).alias("text")).mapInArrow(measure, "fit double")
    counts = fits.groupBy(F.round("fit", FIT_DIGITS).alias("fit")).agg(F.count(F.lit(1)).alias("n"))
    lowest = counts.agg(F.percentile("fit", ODD_SHARE, F.col("n"))).first()[0]
    return -np.inf if lowest is None else lowest - MARGIN


def text_fits(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of every text (rows) in every language, and the best one per n-gram with the slack of short texts.

    The log likelihood is divided by the square root of the n-gram count, since overlapping n-grams are far from
    independent.
    """
    total, grams = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    columns = [np.append(column, 0.0) for column in model.log_prob.T]
    for points, starts, rows in blocks(texts):
        for found in gram_buckets(points, starts):
            np.add.at(grams, rows, np.add.reduceat((found >> BUCKET_BITS) ^ 1, starts))
            for language, column in enumerate(columns):
                np.add.at(total[:, language], rows, np.add.reduceat(column[found], starts))
    root = np.sqrt(np.maximum(grams, 1))
    total /= root[:, None]
    return total, total.max(axis=1) / root + SLACK * np.sqrt(len(ORDERS)) / root


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Best language of every text, and how sure the model is, from 0 to 1."""
    return judge_texts(model, texts)[:2]


def judge_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
    """Best language of every text, how sure the model is, from 0 to 1, and whether the text reads like any of them."""
    known = [text is not None and LETTER.search(text) is not None for text in texts]
    if not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts), known
    total, fit = text_fits(model, texts)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return ([model.languages[best] if ok else UNKNOWN for ok, best in zip(known, odds.argmax(axis=1), strict=True)],
            np.where(known, 1 / odds.sum(axis=1), 0.0).tolist(), (known & (fit >= model.least_fit)).tolist())


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` and ``plausible``, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is everything when the
    model saw no labelled row.  ``plausible`` is false for texts without a letter and for those that fit every learned
    language far worse than labelled texts do; a model without languages finds all letters plausible.  Ties go to the smaller language name.  Columns of ``df`` named
    like an output are replaced; repeated rows get equal results.
    """
    kept = other_columns(df, OUTPUT)
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, plausible = judge_texts(LanguageModel(*shared.value), batch.column(len(kept)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(plausible, pa.bool_())], names=[*kept, *OUTPUT])

    schema = df.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                       F.lit(True).alias("plausible")).schema
    return df.select(*kept, F.col(text).alias("_scored_text")).mapInArrow(predict, schema)


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of four is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = fit_language_model(documents.where(~held_out), "doc_id", "text", "lang")
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify(rows, model).select("doc_id", "held_out", *OUTPUT)
