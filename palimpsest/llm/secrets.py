"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The field tags each token as outside a secret, as its beginning or as its
inside, from the token's shape, the words around it and features of the whole
text. Ordinary words are outside by construction, so a chain falls apart at
them into short ones, and each is decoded by Viterbi.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.memory import freeing

#: Kinds in their order; the last one holds what only the field finds.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A token that may belong to a secret: long, and with a digit. Everything else is outside.
TOKEN = re.compile(r"[A-Za-z0-9+/_=~.-]{12,}")
_DIGIT = re.compile(r"[0-9]")
_KEY_WORD = re.compile(r"pass|pwd|secret|token|key|auth|bearer|credential|private|signature", re.IGNORECASE)
_BORDER = re.compile(r"[\w.@%+-]+@[\w.-]*$|https?://\S*$")

#: Most documents the field is fitted on, and training passes over them.
SAMPLE = 2000
PASSES = 6
OUTSIDE, BEGIN, INSIDE = range(3)
#: Long tokens with digits that are no secrets, for training.
HARMLESS = (
    "20{}-11-{}T10:{}:{}.000Z", "https://www.example{}.com/a/b{}/index.html", "www.example{}.org/news/20{}", "report_20{}_final_v{}.pdf", "10.{}.{}.{}",
    "+49-{}-{}{}-{}", "chapter-{}-section-{}", "ISBN 978-3-{}-{}{}{}-1", "python-3.{}.{}-linux-x86_64", "{}{}{}{}{}{}", "user{}@mail{}.example.com", "src/module{}/file_{}.py",
)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the patterns find, sorted."""
    out = []
    if "=" in text or ":" in text:
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(out)


def chains(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that may be secret; only white space and quotes stand between two of a run."""
    out: list[list[tuple[int, int]]] = []
    if _DIGIT.search(text):
        for m in TOKEN.finditer(text):
            if _DIGIT.search(m[0]):
                if out and not text[out[-1][-1][1] : m.start()].strip(" \t\r\n\"'"):
                    out[-1].append(m.span())
                else:
                    out.append([m.span()])
    return out


def text_features(text: str) -> list[str]:
    """Features of the whole text, shared by its tokens."""
    signs = sum(map(text.count, "={};")) * 50 // (len(text) + 1)
    return [f"signs{min(signs, 3)}", "keyfile" if "-----BEGIN" in text else "nokeyfile"]


def token_features(text: str, start: int, end: int, shared: list[str]) -> list[str]:
    """Shape of a token and the words around it."""
    token, before, after = text[start:end], text[max(0, start - 60) : start], text[end : end + 20]
    counts = Counter(token)
    entropy = -sum(n / len(token) * log2(n / len(token)) for n in counts.values())
    kinds = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "0", token)))
    digits = sum(map(str.isdigit, token)) * 5 // len(token)
    words = before.split()
    return [
        "bias", *shared, f"size{min(len(token) // 8, 6)}", f"entropy{int(entropy * 2)}", f"digits{digits}", f"turns{min(len(kinds) // 3, 8)}",
        f"dots{min(token.count('.'), 4)}", f"cases{any(map(str.islower, token))}{any(map(str.isupper, token))}",
        f"left{before[-1:] if before[-1:] in '=:@/' else 'quote' if before[-1:] in list(chr(34) + chr(39)) else 'space'}",
        f"address{_BORDER.search(before) is not None or after[:1] == '@'}", f"keyword{any(map(_KEY_WORD.search, words[-3:]))}", f"next{after[:1] in list(chr(34) + chr(39))}",
    ]


class Field:
    """Weights of a linear-chain conditional random field over three tags."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -1e4

    def scores(self, chain: list[list[str]]) -> np.ndarray:
        zero = np.zeros(3)
        out = np.array([sum((self.weights.get(f, zero) for f in features), zero) for features in chain])
        out[0, INSIDE] -= 1e4
        return out

    def fit(self, examples: list[tuple[list[list[str]], list[int]]], passes: int = PASSES, rate: float = 0.2) -> Field:
        """Raise the likelihood of the tags by stochastic gradient steps; forward-backward gives the expectations."""
        order = random.Random(0)
        examples = list(examples)
        for done in range(passes):
            order.shuffle(examples)
            step = rate / (1 + done)
            for chain, tags in examples:
                s = self.scores(chain)
                forward, backward = [s[0]], [np.zeros(3)]
                for t in range(1, len(chain)):
                    forward.append(s[t] + np.logaddexp.reduce(forward[-1][:, None] + self.moves, axis=0))
                    backward.append(np.logaddexp.reduce(self.moves + s[-t] + backward[-1], axis=1))
                backward.reverse()
                total = np.logaddexp.reduce(forward[-1])
                for t, (features, tag) in enumerate(zip(chain, tags, strict=True)):
                    change = -np.exp(forward[t] + backward[t] - total)
                    change[tag] += 1
                    for f in features:
                        self.weights[f] = self.weights.get(f, 0) * (1 - 1e-4) + step * change
                    if t:
                        pair = np.exp(forward[t - 1][:, None] + self.moves + s[t] + backward[t] - total)
                        self.moves -= step * pair
                        self.moves[tags[t - 1], tag] += step
        return self

    def decode(self, chain: list[list[str]]) -> list[int]:
        """The most likely tags (Viterbi)."""
        s = self.scores(chain)
        best, back = s[0], []
        for row in s[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]


def examples(text: str, rng: random.Random) -> list[tuple[list[list[str]], list[int]]]:
    """Tagged chains of a text into which invented secrets and harmless tokens are planted at word borders.

    What the fixed patterns find counts as secret too; all else does not.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    planted = []
    for _ in range(2):
        size, parts = rng.choice([20, 24, 32, 40, 64]), rng.choice([1, 1, 1, 3])
        alphabet = rng.choice([letters, letters + "+/", letters + "-_", letters[:26] + letters[-10:]])
        secret = rng.choice(["\n", " "]).join("".join(rng.choices(alphabet, k=size)) for _ in range(parts))
        intro = rng.choice(["key ", "auth: ", "Bearer ", "credential='", "private key\n", "client_secret is ", "", ""])
        place = text.find(" ", rng.randrange(len(text) + 1)) + 1
        text = f"{text[:place]}{intro}{secret} {text[place:]}"
        planted.append(secret)
        place = text.find(" ", rng.randrange(len(text) + 1)) + 1
        text = f"{text[:place]}{rng.choice(HARMLESS).format(*rng.choices(range(10, 99), k=6))} {text[place:]}"
    spans = [(text.find(s), text.find(s) + len(s)) for s in planted] + [(a, b) for a, _, b in fixed_spans(text)]
    shared, out = text_features(text), []
    for chain in chains(text):
        tags: list[int] = []
        for a, b in chain:
            own = next((i for i, (x, y) in enumerate(spans) if x < b and a < y), None)
            follows = own is not None and bool(tags) and tags[-1] != OUTSIDE and spans[own][0] < a - 1 and own < len(planted)
            tags.append(OUTSIDE if own is None else INSIDE if follows else BEGIN)
        out.append(([token_features(text, a, b, shared) for a, b in chain], tags))
    return out


def fit_field(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """A field fitted on at most ``sample`` different texts, the same ones each time.

    Hashes are compared first, so that no other texts are sent to the driver.
    """
    texts = docs.where("length(text) > 0").select("text", F.xxhash64("text").alias("mark"))
    last = texts.select("mark").distinct().orderBy("mark").limit(sample).agg(F.max("mark")).first()[0]
    rows = texts.where(F.col("mark") <= F.lit(last)).distinct().orderBy("mark", "text").limit(sample).collect()
    rng = random.Random(1)
    return Field().fit([e for r in rows for e in examples(r.text, rng)])


def all_spans(text: str, field: Field) -> list[tuple[int, int, int]]:
    """Start, kind and end of the fixed spans and of those the field adds elsewhere, sorted."""
    fixed = fixed_spans(text)
    out, shared = list(fixed), None
    for chain in chains(text):
        shared = shared or text_features(text)
        tags = field.decode([token_features(text, a, b, shared) for a, b in chain])
        found: list[list[int]] = []
        for (a, b), tag in zip(chain, tags, strict=True):
            if tag == BEGIN:
                found.append([a, b])
            elif tag == INSIDE:
                found[-1][1] = b
        out += [(a, 3, b) for a, b in found if not any(x < b and a < y for x, _, y in fixed)]
    return sorted(out)


def find_secrets(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """``doc_id`` and ``found``, the spans (``kind``, ``start``, ``end`` in code points) in every row's ``text``.

    Null and empty texts have none. Repeated rows and null ids come back as given.
    """
    field = field or fit_field(docs)

    def scan(batches):
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t or "", field)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "found"])

    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(freeing(scan), "doc_id long, found array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]", field: Field | None = None) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping spans become one."""
    field = field or fit_field(docs.select(F.col(text).alias("text")))

    def clean(value: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in all_spans(value or "", field):
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, end)
        return "".join([*out, value[at:]]) if out else value

    def run(batches):
        for batch in batches:
            i = batch.schema.get_field_index(text)
            yield batch.set_column(i, text, pa.array([clean(t) for t in batch.column(i).to_pylist()], pa.string()))

    return docs.mapInArrow(freeing(run), docs.schema)
