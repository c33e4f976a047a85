"""Toxicity of texts, scored after hidden spellings are restored.

Leetspeak, spelled-out letters and stretched letters are read as a noisy
channel: each written character stands for one of a few letters or for none.
A Viterbi search over that lattice picks the likeliest letters under a
character language model of the corpus. Words and word stems that tell toxic
training texts from the others, more clearly than chance allows, then give the
score.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.grams import LOWER, text_blocks
from palimpsest.llm.labelled import with_ids

#: Letters that a written sign may stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log probability of writing a letter as a sign, of a sign or separator that stands for nothing, and of a repeated letter.
AS_SIGN, NOTHING, REPEATED = log(0.2), log(0.02), log(0.05)
THRESHOLD = 0.7
#: Lengths of the word beginnings that count as stems.
STEMS = (3, 4, 5, 6)
#: A stem stands for words that were never seen, so hardly any clean text may hold it.
STEM_CLEAN = 0.02
#: Restored spellings kept per task.
CACHE = 200_000

_WORD = re.compile(r"[^\W\d_]+")
_SIGN = re.compile(r"[0-9@$!|+]")
_HIDDEN = re.compile(r"(?<![\w@$!|+])(?=[a-z0-9@$!|+]*[0-9@$!|+][a-z]|[a-z]{2,}[0-9])(?=[0-9@$!|+]*[a-z])[a-z0-9@$!|+]{3,}")
_STRETCHED = re.compile(r"[a-z]*([a-z])\1\1[a-z]*")
_SPELLED = re.compile(r"(?<!\w)[a-z0-9@$](?:[ ._*-][a-z0-9@$!|+]){3,}(?!\w)")
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after any three, over all texts; 0 stands for what is no letter.

    The table has 27**4 entries whatever the corpus holds.
    """

    def count(batches):
        for batch in batches:
            total = np.zeros(27**4, np.int64)
            for block in text_blocks(batch.column(0)):
                c = np.concatenate((np.zeros(3, np.int64), _CLASS[LOWER[block.data]], np.zeros(1, np.int64)))
                total += np.bincount(((c[:-3] * 27 + c[1:-2]) * 27 + c[2:-1]) * 27 + c[3:], minlength=27**4)
            code = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], ["code", "n"])

    rows = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(27**4)
    n[np.asarray(rows["code"], np.int64)] = np.asarray(rows["n"], np.float64)
    p = np.full(27, 1 / 27)
    for order in range(1, 5):
        own = n.reshape(-1, 27**order).sum(axis=0).reshape(-1, 27)
        lower = p if order < 3 else np.tile(p.reshape(-1, 27), (27, 1))
        p = (own + 2 * lower.reshape(-1, 27)) / (own.sum(axis=1, keepdims=True) + 2) if order > 1 else (own + 1) / (own.sum() + 27)
    return np.log(p).ravel()


def word_marks(word: str) -> list[str]:
    """A word, closed by a full stop, and its stems: inflected insults share only those."""
    return [word[:k] for k in STEMS if len(word) >= k] + [word + "."] if len(word) >= STEMS[0] else []


class Restorer:
    """Most likely letters behind a hidden spelling."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.known: dict[str, str] = {}

    def word(self, written: str) -> str:
        if written not in self.known:
            if len(self.known) >= CACHE:
                self.known.clear()
            self.known[written] = self._decode(written)
        return self.known[written]

    def _decode(self, written: str) -> str:
        model, paths, before = self.model, {0: (0.0, "")}, ""
        for sign in written:
            letters = [(sign, 0.0)] if "a" <= sign <= "z" else [(x, AS_SIGN) for x in LEET.get(sign, "")]
            skip = REPEATED if sign == before else NOTHING if not "a" <= sign <= "z" else None
            if sign in " ._*-":
                skip = 0.0
            new: dict[int, tuple[float, str]] = {}
            for state, (score, text) in paths.items():
                if skip is not None and new.get(state, (-1e99,))[0] < score + skip:
                    new[state] = (score + skip, text)
                for letter, cost in letters:
                    code = state * 27 + ord(letter) - 96
                    s, after = score + cost + model[code], code % 19683
                    if new.get(after, (-1e99,))[0] < s:
                        new[after] = (s, text + letter)
            paths, before = new, sign
        return max((score + model[state * 27], text) for state, (score, text) in paths.items())[1]

    def text(self, text: str) -> str:
        """``text`` in lower case, followed by what its hidden spellings restore to."""
        text = text.lower()
        found = [m.group() for m in _STRETCHED.finditer(text)] + [m.group() for m in _SPELLED.finditer(text)]
        if _SIGN.search(text):
            found += _HIDDEN.findall(text)
        return " ".join([text, *map(self.word, found)]) if found else text


def toxic_words(train: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Words and stems that mark toxic texts with the chance each gives, and the chance without any.

    ``train`` has ``text`` and ``toxic``. Evidence is counted in documents.
    Toxic ones that show a mark first between the same neighbours count once,
    so that copies of one text are one piece of evidence. A mark is used if its
    excess is beyond what chance would show among as many.
    """

    def places(batches):
        restore = Restorer(model)
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                words = _WORD.findall(restore.text(text))
                first = {"": hash_pair(text, "")}
                for a, w, b in zip(["", *words], words, [*words[1:], ""], strict=False):
                    for mark in word_marks(w):
                        if mark not in first:
                            first[mark] = hash_pair(a, b)
                found.update(first.items())
            yield pa.RecordBatch.from_pylist([{"word": w, "around": a} for w, a in found], pa.schema([("word", pa.string()), ("around", pa.int64())]))

    toxic = train.where("toxic = 1").select("text").mapInArrow(places, "word string, around long").distinct()
    toxic = toxic.groupBy("word").agg(F.count("*").alias("t")).where("t >= 4").checkpoint()

    def others(batches):
        restore = Restorer(model)
        for batch in batches:
            n: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                n.update({"", *(m for w in set(_WORD.findall(restore.text(text))) for m in word_marks(w))})
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.string()), pa.array(list(n.values()), pa.int64())], ["word", "n"])

    clean = train.where("toxic = 0").select("text").mapInArrow(others, "word string, n long").groupBy("word").agg(F.sum("n").alias("c")).checkpoint()
    toxic_texts, clean_texts = ((table.where("word = ''").agg(F.sum(n)).first()[0] or 0) for table, n in ((toxic, "t"), (clean, "c")))
    base = (toxic_texts + 1) / (toxic_texts + clean_texts + 2)
    marks = toxic.where("word != ''")
    least = log(100 * max(1, marks.count()))

    t, c, p = F.col("t"), F.col("c"), F.col("p")
    both = marks.join(clean, "word", "left").fillna(0, "c").withColumn("p", (t + base) / (t + c + 1))
    telling = F.when(F.endswith("word", F.lit(".")), p > 0.5).otherwise(c <= STEM_CLEAN * t)
    evidence = t * F.log(p / base) + c * F.log((1 - p) / (1 - base))
    return dict(map(tuple, both.where(telling & (evidence > least)).select("word", "p").collect())), base


def hash_pair(a: str, b: str) -> int:
    """A hash that does not depend on the process."""
    return xxhash.xxh3_64_intdigest(f"{a} {b}") >> 1


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``words`` found for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` of the training documents. Null
    and empty texts get the score of a text without any marked word.
    """
    model = letter_model(docs)
    train = with_ids(docs, labels.select("doc_id", "toxic").dropna()).select("text", "toxic").checkpoint()
    marked, base = toxic_words(train, model)

    heads = {mark[: STEMS[0]] for mark in marked}

    def score(batches):
        restore = Restorer(model)
        for batch in batches:
            scores, words = [], []
            for text in batch.column(1).to_pylist():
                likely = {w for w in _WORD.findall(restore.text(text or "")) if w[: STEMS[0]] in heads}
                chance = {w: max((marked.get(mark, 0) for mark in word_marks(w)), default=0) for w in sorted(likely)}
                scores.append(1 - (1 - base) * float(np.prod([1 - p for p in chance.values()])))
                words.append([w for w, p in chance.items() if p])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(words, pa.list_(pa.string()))], ["doc_id", "score", "words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, words array<string>")
