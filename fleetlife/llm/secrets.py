"""Find credentials in texts with patterns and a linear-chain conditional random field.

Three patterns find credentials of well-known shape.  The random field reads a
text as words and tags each as beginning, continuing or outside a secret, from
the word's shape, its neighbours and the file.  It learns from what the
patterns find.  In part of the examples the secret is rewritten, in another
alphabet and length and often without the word that gives it away, so the field
also recognises secrets that fit no pattern.  Other examples put joined words of
the text, such as names of files and addresses, in the secret's place as things
that aren't secrets.  Patterns' spans always stay.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import blocks, bounded_sample, document_key, utf8

#: Name, pattern, and the group and length that a match needs to count.
PATTERNS = (
    ("assign", re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          rb"""([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(rb"[0-9a-f]+"), 0, 24),
)
LEARNED = "tagged"
#: Texts that training reads, and words around a secret that it learns from.
TRAINING_TEXTS, AROUND = 8000, 12
#: Most stretches of each kind from one block of texts, and from its rewritten copies.
STRETCHES, REWRITTEN = 60, 20

#: Rewritten copies of each training text that holds a secret.
COPIES = 3
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_DIGITS = b"0123456789"
#: Characters of made-up secrets.
ALPHABETS = (_LETTERS + _LETTERS.upper() + _DIGITS, _LETTERS + _LETTERS.upper() + _DIGITS + b"+/_-",
             _LETTERS + _DIGITS, _LETTERS.upper() + _DIGITS)

_WORD = re.compile(rb"\S+")
_KEYWORD = re.compile(rb"(?i:pass|pwd|secret|token|key|auth|credential)")
_HEX_RUN = re.compile(rb"[0-9a-f]{24,}")
_CLASSES = np.zeros(256, np.int64)  # 0 other, 1 lower, 2 upper, 3 digit, 4 "=:", 5 quotes, 6 "+/_-"
for _k, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                             b"0123456789", b"=:", b"\"'`", b"+/_-"), 1):
    _CLASSES[list(_chars)] = _k
_OUT, _BEGIN, _INSIDE = range(3)

Span = tuple[str, int, int]


def pattern_spans(text: bytes) -> list[Span]:
    """What the patterns find, as kind, first byte and end."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "hex":  # a run counts as a whole, so shorter runs need no match of their own
            pattern = _HEX_RUN
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text)
                  if len(m[group]) >= least]
    return found


def shapes(words: np.ndarray) -> np.ndarray:
    """Features of each word by itself."""
    lengths = np.fromiter((len(w) for w in words), np.int64, len(words))
    joined = b"\n".join([*words, b""])
    raw = np.frombuffer(joined, np.uint8)
    word = np.repeat(np.arange(len(words)), lengths + 1)
    kind = _CLASSES[raw]
    letters = raw != 10
    counts = np.bincount(word[letters] * 7 + kind[letters], minlength=7 * len(words)).reshape(-1, 7)
    share = counts / np.maximum(lengths, 1)[:, None]
    turn = (kind[1:] != kind[:-1]) & letters[1:] & letters[:-1]
    turns = np.bincount(word[1:][turn], minlength=len(words)) / np.maximum(lengths, 1)
    keyword = np.zeros(len(words))
    keyword[word[[m.start() for m in _KEYWORD.finditer(joined)]]] = 1
    mixed = (counts[:, 3] > 0) & (counts[:, 1] + counts[:, 2] > 0)
    return np.column_stack([
        np.ones(len(words)), lengths <= 3, (lengths > 7) & (lengths <= 15), lengths > 15, lengths > 23,
        share, turns, keyword, mixed, mixed & (lengths > 15), counts[:, 4] > 0,
        (share[:, 4] > 0.99), counts[:, 0] > 0]).astype(float)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word codes of all texts, their features, the text of each word, and file features."""
    split = [t.split() for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    codes, vocabulary = pd.factorize(np.array([w for s in split for w in s], dtype=object))
    looks = shapes(np.asarray(vocabulary, dtype=object)) if len(vocabulary) else np.zeros((0, 19))
    text = np.repeat(np.arange(len(texts)), sizes)
    digits = np.bincount(text, looks[codes, 8] > 0, len(texts)) / np.maximum(sizes, 1)
    return codes, looks, text, np.column_stack([digits, np.log1p(sizes) / 10])


@dataclass
class SecretTagger:
    """Weights of a word's own, previous and next word's and the file's features, and of steps."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    file: np.ndarray
    step: np.ndarray

    def tag(self, texts: list[bytes]) -> dict[int, np.ndarray]:
        """Most likely tags (Viterbi) of the words of each text in which any isn't outside."""
        codes, looks, text, files = _tokens(texts)
        if not len(codes):
            return {}
        score = (looks @ self.own)[codes] + (files @ self.file)[text]
        same = text[1:] == text[:-1]
        score[1:] += (looks @ self.before)[codes[:-1]] * same[:, None]
        score[:-1] += (looks @ self.after)[codes[1:]] * same[:, None]
        tags = np.zeros(len(codes), np.int64)
        gain = (self.step[:, :, None] + self.step[None] - self.step[:, :1, None] - self.step[None, :1]).max()
        open_words = np.flatnonzero(score[:, 0] - score[:, 1:].max(axis=1) <= max(gain, 0))
        # every other word is outside whatever its neighbours are, so the runs between are independent
        cuts = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(text[open_words]) > 0)) + 1
        for run in np.split(open_words, cuts) if len(open_words) else []:
            tags[run] = self._decode(score[run])
        return {t: tags[text == t] for t in np.unique(text[tags > 0]).tolist()}

    def _decode(self, score: np.ndarray) -> list[int]:
        best, origins = self.step[_OUT] + score[0], []
        for row in score[1:]:
            paths = best[:, None] + self.step
            origins.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int((best + self.step[:, _OUT]).argmax())]
        for origin in reversed(origins):
            tags.append(int(origin[tags[-1]]))
        return tags[::-1]

    def spans(self, texts: list[bytes]) -> list[tuple[list[Span], list[Span]]]:
        """Per text the patterns' spans, and those that the field adds, in bytes."""
        tagged = self.tag(texts)
        found = []
        for i, text in enumerate(texts):
            base, added = pattern_spans(text), []
            if i in tagged:
                start = None
                places = [m.span() for m in _WORD.finditer(text)]
                for (begin, end), tag in zip([*places, (0, 0)], [*tagged[i], _OUT], strict=True):
                    if start is not None and tag != _INSIDE:
                        added.append((LEARNED, start, last))
                        start = None
                    if start is None and tag != _OUT:
                        start = begin
                    last = end
                added = [(kind, a, b) for kind, a, b in added
                         if all(b <= begin or end <= a for _, begin, end in base)]
            found.append((base, added))
        return found


def _made_up(rng: np.random.Generator) -> bytes:
    """A random secret, in half of the cases after a name or a prefix."""
    alphabet = np.frombuffer(ALPHABETS[rng.integers(len(ALPHABETS))], np.uint8)
    value = rng.choice(alphabet, rng.integers(16, 49)).tobytes()
    name = rng.choice(np.frombuffer(_LETTERS, np.uint8), rng.integers(2, 9)).tobytes()
    lead = (b"", b"", b"", name + b"_", name + b"-", name + b"=", name + b": ", name + b' = "')[rng.integers(8)]
    return lead + value + (b'"' if lead.endswith(b'"') else b"")


def _joined_words(text: bytes, rng: np.random.Generator) -> bytes:
    """Words of the text and numbers joined as in addresses, times, constants and names of files."""
    words = text[:4096].split() or [b"a"]
    parts = [words[i] for i in rng.integers(0, len(words), rng.integers(0, 5))]
    style = rng.integers(4)
    if style < 2:
        parts = [w.capitalize() if style else w.upper() for w in parts]
    for _ in range(rng.integers(1, 3) if parts else rng.integers(3, 7)):
        parts.insert(rng.integers(0, len(parts) + 1), b"%d" % rng.integers(0, 10 ** rng.integers(1, 9)))
    marks = (b"/", b"-", b"_", b".", b":", b"T")
    main = marks[rng.integers(5)]
    joined = parts[0] + b"".join((main if rng.random() < 0.7 else marks[rng.integers(6)]) + w for w in parts[1:])
    return (b"", b"", b"https://", b"(")[rng.integers(4)] + joined + (b"", b"Z")[rng.integers(2)]


def _rewritten(text: bytes, spans: list[Span], rng: np.random.Generator) -> tuple[bytes, list[Span]]:
    """The text with other things where its secrets are, and the secrets among them."""
    done, kept, at, size = [], [], 0, 0
    for _, begin, end in sorted(spans, key=lambda s: s[1]):
        if begin < at:  # overlaps the one before
            continue
        end = max(e for _, b, e in spans if b < end and e > begin)
        secret = rng.random() < 0.6
        new = _made_up(rng) if secret else _joined_words(text, rng)
        done += [text[at:begin], new]
        size += begin - at
        if secret:
            kept.append((LEARNED, size, size + len(new)))
        size += len(new)
        at = end
    return b"".join([*done, text[at:]]), kept


def _stretches(texts: list[bytes], rng: np.random.Generator) -> dict[str, np.ndarray] | None:
    """Inputs and true tags of words around secrets, around other odd words and anywhere."""
    found = [(t, pattern_spans(t)) for t in texts]
    holding = [f for f in found if f[1]]
    parts = [_examples(found, STRETCHES, rng)]
    for _ in range(COPIES if holding else 0):
        drawn = [holding[i] for i in rng.permutation(len(holding))[:REWRITTEN]]
        parts.append(_examples([_rewritten(t, spans, rng) for t, spans in drawn], REWRITTEN, rng))
    parts = [p for p in parts if p]
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else None


def _examples(found: list[tuple[bytes, list[Span]]], each: int,
              rng: np.random.Generator) -> dict[str, np.ndarray] | None:
    texts = [t for t, _ in found]
    codes, looks, text, files = _tokens(texts)
    if len(codes) < 2 * AROUND:
        return None
    labels = np.zeros(len(codes), np.int64)
    first = np.searchsorted(text, np.arange(len(texts)))
    for i, (t, spans) in enumerate(found):
        if spans:
            places = np.array([m.span() for m in _WORD.finditer(t)])
            for _, begin, end in sorted(spans, key=lambda s: -s[1]):
                covered = first[i] + np.flatnonzero((places[:, 0] < end) & (places[:, 1] > begin))
                labels[covered] = _INSIDE
                labels[covered[0]] = _BEGIN
    odd = np.flatnonzero((looks[codes, 8] > 0) & (labels == _OUT))
    middle = np.concatenate([rng.permutation(np.flatnonzero(labels == _BEGIN))[:each],
                             rng.permutation(odd)[:each], rng.integers(0, len(codes), each)])
    at = np.clip(middle - AROUND, 0, len(codes) - 2 * AROUND)[:, None] + np.arange(2 * AROUND)
    left, right = np.maximum(at - 1, 0), np.minimum(at + 1, len(codes) - 1)
    return {"own": looks[codes[at]],
            "before": looks[codes[left]] * (text[left] == text[at])[..., None],
            "after": looks[codes[right]] * (text[right] == text[at])[..., None],
            "file": files[text[at]], "tags": np.eye(3)[labels[at]]}


def train(texts: list[bytes], steps: int = 150, seed: int = 5) -> SecretTagger:
    """Fit by the likelihood of the patterns' tags, over stretches of words.

    Without a secret to learn from, the field finds none.
    """
    rng = np.random.default_rng(seed)
    found = [s for block in blocks(texts, 1 << 20) if (s := _stretches(block, rng))]
    size = shapes(np.array([b"a"], dtype=object)).shape[1]
    model = SecretTagger(np.zeros((size, 3)), np.zeros((size, 3)), np.zeros((size, 3)),
                         np.zeros((2, 3)), np.array([[0.0, 0, -4], [0, -2, 0], [0, -2, 0]]))
    model.own[0, _OUT] = 5.0
    if not any(s["tags"][..., _BEGIN].any() for s in found):
        return model
    inputs = {k: np.concatenate([s[k] for s in found]) for k in ("own", "before", "after", "file", "tags")}
    truth = inputs.pop("tags")
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    moments = {k: [np.zeros_like(getattr(model, k)) for _ in range(2)] for k in (*inputs, "step")}
    for n in range(1, steps + 1):
        score = sum(v @ getattr(model, k) for k, v in inputs.items())
        one, two = _marginals(score, model.step)
        error = (one - truth).reshape(-1, 3)
        slopes = {k: v.reshape(len(error), -1).T @ error for k, v in inputs.items()}
        slopes["step"] = two - pairs
        for k, slope in slopes.items():
            slope = slope / len(truth) + 1e-3 * getattr(model, k)
            a, b = moments[k]
            a += 0.1 * (slope - a)
            b += 0.01 * (slope ** 2 - b)
            setattr(model, k, getattr(model, k) - 0.1 * (a / (1 - 0.9 ** n)) / (
                np.sqrt(b / (1 - 0.99 ** n)) + 1e-8))
    return model


def _marginals(score: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each place, and expected number of each step (forward-backward)."""
    weight = np.exp(score - score.max(axis=2, keepdims=True))
    move = np.exp(step)
    n, length, _ = score.shape
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        ahead[:, t] = (ahead[:, t - 1] @ move) * weight[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    expected = np.zeros((3, 3))
    for t in range(length - 2, -1, -1):
        right = weight[:, t + 1] * back[:, t + 1]
        joint = ahead[:, t, :, None] * move * right[:, None, :]
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[:, t] = right @ move.T
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
    one = ahead * back
    return one / one.sum(axis=2, keepdims=True), expected


def fit_secrets(docs: DataFrame, texts: int = TRAINING_TEXTS) -> SecretTagger:
    """Train on a bounded sample of the column ``text``."""
    rows = docs.where("length(text) > 0")
    drawn = bounded_sample(rows, document_key(rows), texts, rows.count(), "secrets")
    return train(sorted(drawn.select(utf8(F.col("text")).alias("t")).toArrow()["t"].to_pylist()))


def secrets(text: Column, model: SecretTagger, spark) -> Column:
    """Struct of ``base`` and ``added``: arrays of ``kind``, ``start`` and ``end``.

    Positions count code points from 0; ``end`` is exclusive.  Spans are sorted
    by start, then kind.  Null counts as empty.
    """
    shared = spark.sparkContext.broadcast(model)
    order = {kind: k for k, kind in enumerate([p[0] for p in PATTERNS] + [LEARNED])}
    spans = "array<struct<kind:string, start:bigint, end:bigint>>"

    @F.pandas_udf(f"struct<base:{spans}, added:{spans}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for block in blocks(texts):
            for t, both in zip(block, shared.value.spans(block), strict=True):
                # code points that start before each byte
                place = np.concatenate([[0], np.cumsum((np.frombuffer(t, np.uint8) & 0xC0) != 0x80)])
                rows.append([[{"kind": kind, "start": int(place[a]), "end": int(place[b])}
                              for kind, a, b in sorted(s, key=lambda s: (s[1], order[s[0]]))]
                             for s in both])
        return pd.DataFrame(rows, columns=["base", "added"])

    return find(utf8(text))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many credentials of each kind it holds and where."""
    found = docs.select("doc_id", secrets(F.col("text"), fit_secrets(docs), docs.sparkSession).alias("s"))
    kinds = F.array(*[F.lit(p[0]) for p in PATTERNS], F.lit(LEARNED))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    both = F.array_sort(F.transform(F.concat("s.base", "s.added"), lambda s: F.struct(
        s.start.alias("start"), F.array_position(kinds, s.kind).alias("rank"),
        s.kind.alias("kind"), s.end.alias("end"))))
    def count(kind: str) -> Column:
        return F.size(F.filter("s.base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, *_ in PATTERNS], F.sha2(listed(F.col("s.base")), 256).alias("base_sha256"),
                        listed(both).alias("spans"))


def redacted(text: Column, found: Column) -> Column:
    """The text with each span replaced by ``[secret]``; overlapping spans count as one."""
    spans = F.array_sort(F.transform(F.concat(found.base, found.added),
                                     lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate(spans, start, lambda s, x: F.when(x.start >= s.at, F.struct(
        F.concat(s.done, F.substring(text, (s.at + 1).cast("int"), (x.start - s.at).cast("int")),
                 F.lit("[secret]")).alias("done"), x.end.alias("at"))).otherwise(
        F.struct(s.done.alias("done"), F.greatest(s.at, x.end).alias("at"))))
    whole = F.concat(cut.done, F.substring(text, (cut.at + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
