"""Language identification with error-correcting output codes."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake.llm.ngrams import byte_grams, letter_bytes, slot_counts

UNKNOWN = "und"
LONGEST, BITS = 3, 15  # byte n-grams up to this length, hashed to this many bits
PREDICTION = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (languages x bits, -1 or 1), n-gram weights (bits x slots), decoding weights, and how much more
    likely each of the longest n-grams is in each language than in noise (log odds, languages x slots)."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    likeness: np.ndarray


def codewords(classes: int, longest: int = 63, seed: int = 0) -> np.ndarray:
    """A codeword per class. Up to six classes get every possible split into two sides, which keeps
    all codewords equally far apart; more get the best of several random codes."""
    if classes < 2:
        return np.ones((classes, 0), dtype=np.int8)  # nothing to tell apart
    if classes <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(splits, dtype=np.int8).reshape(-1, classes).T
    draw = np.random.default_rng(seed)
    codes = [draw.choice(np.array([-1, 1], dtype=np.int8), (classes, longest)) for _ in range(50)]

    def nearest(code: np.ndarray) -> int:
        same = code.astype(int) @ code.T
        return -int(same[~np.eye(classes, dtype=bool)].max())

    best = max(codes, key=nearest)
    return best[:, np.abs(best.sum(axis=0)) < classes]  # a bit that is the same for all says nothing


def text_grams(text: str) -> np.ndarray:
    """Slots of all n-grams of `text`."""
    return byte_grams(letter_bytes(text), LONGEST, BITS)


def margins(slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each binary classifier's mean log odds over the n-grams in `slots`."""
    counts = np.bincount(slots, minlength=1 << BITS)
    used = np.flatnonzero(counts)
    return weights[:, used] @ counts[used] / max(1, len(slots))


def decode(margin: np.ndarray, codes: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """Loss of every codeword: the logistic loss of each bit, weighted by how far the bit's
    classifier can be trusted on that language."""
    return (trust * np.logaddexp(0, -codes * margin * 8)).sum(axis=1)


def nearest_language(slots: np.ndarray, model: LanguageModel) -> tuple[int, float]:
    """The language whose codeword has the least loss for the n-grams in `slots`, and its share among all codewords."""
    losses = decode(margins(slots, model.weights), model.codes, model.trust)
    return int(losses.argmin()), float(1 / np.exp(losses.min() - losses).sum())


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def gram_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """How often each n-gram slot occurs in each language: `lang`, `slot`, `n`."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = (text_grams(text) for text in texts)
                totals[lang] = totals.get(lang, 0) + slot_counts(grams, BITS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": used, "n": total[used]})

    return (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
            .mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          probe: int = 2_000) -> LanguageModel:
    """Learns from all rows of `docs` that have a text and a language.

    Every bit of the code splits the languages into two sides. Its classifier weighs an n-gram by
    the log odds of its share on either side, each language counting alike. Only n-gram counts per
    language reach the driver. How far to trust each classifier on each language is measured on at
    most `probe` training texts, picked by the hash of their id.
    """
    counts = gram_counts(docs, text_col, lang_col).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((len(languages), 1 << BITS))
    table[counts["lang"].map({lang: k for k, lang in enumerate(languages)}).astype(int), counts["slot"]] = counts["n"]
    shares = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.array([np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0))
                        for bit in codes.T]).reshape(-1, 1 << BITS)
    right, seen = np.ones(codes.shape), np.full((len(languages), 1), 2.0)
    if len(languages) > 1:
        texts = docs.select(F.xxhash64(id_col).alias("pick"), F.col(lang_col).alias("lang"),
                            F.col(text_col).alias("text")).dropna()
        last = texts.select("pick").orderBy("pick").limit(probe).agg(F.max("pick")).first()[0]
        # Measured where the rows are; the driver gets one number per bit.
        signs = F.pandas_udf(lambda text: pd.Series([(margins(text_grams(t), weights) > 0).tolist() for t in text]),
                             "array<boolean>")
        rows = texts.where(F.col("pick") <= last).select("lang", signs("text").alias("signs")).limit(probe).collect()
        for row in rows:
            k = languages.index(row["lang"])
            right[k] += np.array(row["signs"]) == (codes[k] > 0)
            seen[k] += 1
    # In noise, the longest n-grams, one in LONGEST of all, fall on every slot alike.
    likeness = (np.log(shares) + np.log(LONGEST << BITS)).astype(np.float32)
    return LanguageModel(languages, codes, weights.astype(np.float32), right / seen, likeness)


def predict(text: Column, model: LanguageModel, clear: float = 0.6) -> Column:
    """The language of `text` as a struct of `lang_pred`, `score` (0 to 1) and `ambiguous`.

    The codeword with the least loss wins. The score is its share among all codewords, and under
    `clear` the text is flagged as ambiguous. Null and texts without a letter are `und` with score 0.
    """
    @F.pandas_udf(PREDICTION)
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not model.languages or not has_letter(text):
                rows.append((UNKNOWN, 0.0, True))
                continue
            language, score = nearest_language(text_grams(text), model)
            rows.append((model.languages[language], score, score < clear))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return identify(text)


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, is never learned from. Null ids are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Learns from the labelled documents that are not held out, and predicts all.

    Returns one row per input row: the id column, `held_out`, `lang_pred`, `score`, `ambiguous`.
    Without labelled documents every prediction is `und`. Other columns are ignored.
    """
    model = train(docs.where(~held_out(id_col)), text_col, lang_col, id_col)
    return (docs.select(F.col(id_col), held_out(id_col).alias("held_out"), predict(F.col(text_col), model).alias("p"))
            .select(id_col, "held_out", "p.*"))


def in_some_language(text: str | None, model: LanguageModel, short: int = 50) -> bool:
    """False for texts without a letter, and for those that look like noise rather than the language that the
    codewords identify in them: on average, each of the longest n-grams is e times as likely in noise. `short`
    n-grams that favour neither side are added, so a few odd words do not decide. A model without languages
    accepts every letter."""
    if not has_letter(text):
        return False
    if not model.languages:
        return True
    data = letter_bytes(text)
    slots = byte_grams(data, LONGEST, BITS)
    language, _ = nearest_language(slots, model)
    longest = slots[len(slots) - max(0, len(data) - LONGEST + 1):]
    return bool(model.likeness[language, longest].sum() > -(len(longest) + short))


def drop_unidentified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      id_col: str = "doc_id") -> DataFrame:
    """`docs` without the documents in no language: null texts, texts without a letter, and noise such as
    random letters or encoded data (see `in_some_language`).

    Scripts that no labelled document has count as noise, but for very short texts. Without labelled
    documents, every text with a letter stays.
    """
    model = train(docs.where(~held_out(id_col)), text_col, lang_col, id_col)
    belongs = F.pandas_udf(lambda texts: texts.map(lambda text: in_some_language(text, model)).astype(bool), "boolean")
    return docs.where(belongs(text_col))
