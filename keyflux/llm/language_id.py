"""Language identification by word frequencies, with character n-grams for unknown words.

Each word of a text votes with its log frequency in every language.  A word
that the training texts lack is scored by its character n-grams instead: the
longest ones that are known, or else ever shorter ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
CACHED_WORDS = 100_000


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams: ``terms`` maps a term to its row of ``scores``, one column a language."""

    languages: list[str]
    terms: dict[str, int]
    scores: np.ndarray
    floor: np.ndarray


class _WordScores(dict):
    """Scores of words met so far, filled by backing off to n-grams; emptied when it grows large."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> np.ndarray:
        model = self.model
        row = model.terms.get(f" {word} ")
        if row is not None:
            score = model.scores[row]
        else:
            score = model.floor
            marked = f"<{word}>"
            for n in range(min(LONGEST_GRAM, len(marked)), 0, -1):
                known = [model.terms[g] for i in range(len(marked) - n + 1) if (g := marked[i:i + n]) in model.terms]
                if known:
                    score = model.scores[known].mean(axis=0)
                    break
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = score
        return score


def _terms(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from collections import Counter

    for batch in texts:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"], batch["text"]):
            counts.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
        for lang, words in ((lang, words) for lang, words in counts.items() if words):
            yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})


def fit_language_model(docs: DataFrame, sample_per_language: int = 2_000, least_count: int = 6) -> LanguageModel:
    """Learn word and n-gram frequencies from the ``text`` and ``lang`` of labelled documents.

    At most about ``sample_per_language`` documents of each language are read,
    chosen evenly by a hash of their text, so the model's size does not grow
    with the corpus.  Terms that no language has ``least_count`` times are left out.
    Rows without a text or language are ignored, and so are languages whose texts
    hold no known term; with none left, the model knows no language.
    """
    labelled = docs.select("lang", "text").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items())
                            for x in (lang, min(1.0, sample_per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.try_element_at(shares, F.col("lang")) * (1 << 20))
    words = drawn.mapInPandas(_terms, "lang string, word string, n bigint") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    grams = words.select("lang", "n", marked.alias("marked"), F.explode(
        F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("width")).where("width <= length(marked)").select(
        "lang", "n", "width", "marked", F.explode(F.expr("sequence(1, length(marked) - width + 1)")).alias("at")).groupBy(
        "lang", "width", F.expr("substring(marked, at, width)").alias("term")).agg(F.sum("n").alias("n"))
    terms = words.select("lang", F.lit(0).alias("width"), F.concat(F.lit(" "), "word", F.lit(" ")).alias("term"), "n") \
        .unionByName(grams)
    # What any language has often enough is known, and then counts in every language that has it at all.
    counted = terms.groupBy("width", "term").agg(F.max("n").alias("most"), F.collect_list(F.struct("lang", "n")).alias(
        "counts")).where(F.col("most") >= least_count).select("width", "term", F.inline("counts")).toPandas()
    languages = sorted(set(counted["lang"]))
    index = {t: i for i, t in enumerate(dict.fromkeys(counted["term"]))}
    column = {lang: i for i, lang in enumerate(languages)}
    widths = np.zeros(len(index), np.int64)
    rows = counted["term"].map(index).to_numpy(np.int64)
    cols = counted["lang"].map(column).to_numpy(np.int64)
    widths[rows] = counted["width"]
    # Half an occurrence more for every known term.  In each language the shares of the known terms of one width
    # add up to one, so that a language with little text favours none that it lacks.
    counts = np.full((len(index), len(languages)), 0.5)
    counts[rows, cols] += counted["n"].to_numpy(float)
    total = np.zeros((LONGEST_GRAM + 1, len(languages)))
    np.add.at(total, widths, counts)
    scores = np.log(counts / total[widths])
    return LanguageModel(languages, index, scores.astype(np.float32), np.zeros(len(languages), np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, from its whole ``text`` alone.

    ``score`` is the predicted language's share, 0 to 1, when the mean word
    scores are taken as evidence from up to 20 independent words.  Texts that
    are null or hold no letter get ``und`` and 0, as do all texts under a model that
    knows no language.  Ties go to the language first in alphabetical order.
    Columns named ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = _WordScores(model)
        for batch in texts:
            names, shares = [], []
            for text in batch:
                # Fractions and the like pass for letters in the pattern.
                words = LETTERS.findall(text.lower()) if text and model.languages and any(map(str.isalpha, text)) else []
                if not words:
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                total = np.zeros(len(model.languages))
                for at in range(0, len(words), 4096):
                    total += np.array([known[w] for w in words[at:at + 4096]]).sum(axis=0)
                likely = np.exp((total - total.max()) / len(words) * min(len(words), 20))
                best = int(total.argmax())
                names.append(model.languages[best])
                shares.append(float(likely[best] / likely.sum()))
            yield pd.DataFrame({"lang_pred": names, "score": shares})

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    # A name longer than all others clashes with none.
    name = "_guess" + max(docs.columns, key=len)
    return docs.withColumn(name, guess("text")).select(*docs.columns, f"`{name}`.lang_pred", f"`{name}`.score")
