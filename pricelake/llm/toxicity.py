"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
Every window of a text, a word with the spaces around it, is compressed with the
ordinary dictionary alone and with both together.  A window that toxic text made
cheaper is evidence; how much each saving counts, and from which total a text is
toxic, is calibrated on texts that neither dictionary has seen.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The training sample: about so many labelled texts of each kind, and so many
# characters from a random place of each.
SAMPLE_TEXTS = {1: 2500, 0: 5000}
SAMPLE_CHARS = 8000
# Bytes of the dictionary trained on ordinary text, and most windows added to it.
ORDINARY_BYTES = 8192
ADDED_WINDOWS = 4000
# A window is typical of toxic text if at least so many toxic texts of the sample
# have it, and its share of them is so many times its share of ordinary ones.
MIN_TEXTS, MIN_RATIO = 4, 20
# Larger savings, in bytes, count alike.
MAX_SAVING = 7
TOXIC_FROM = 0.3
# Windows whose evidence a worker remembers.
KNOWN_WINDOWS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")
# Both dictionaries end with it and every window starts with it, so that zstandard
# never stores a window uncompressed and all lengths can be compared.
_LEAD = b"0123456789abcdefghijklmnopqrstuvwxyz"


def windows(text: str | None) -> list[str]:
    """The lower-case words of a whole text, runs of letters."""
    return _WORD.findall((text or "").lower())


def _framed(window: str) -> bytes:
    return b" " + window.encode("utf-8", "replace") + b" "


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=17, chain_log=17, search_log=7, min_match=3, target_length=32,
        strategy=zstandard.STRATEGY_BTOPT, write_checksum=False, write_content_size=False, write_dict_id=False)
    data = zstandard.ZstdCompressionDict(dictionary + _LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=data)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the evidence of each saving from 0 bytes on, and the
    weights of one, the evidence and the logarithm of the number of windows."""

    ordinary: bytes
    toxic: bytes
    evidence: tuple[float, ...]
    weights: tuple[float, float, float]


class Scorer:
    """Applies a model; remembers the windows that it has compressed."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, float] = {}
        self.alone = _compressor(model.ordinary)
        self.both = _compressor(model.ordinary + model.toxic)

    def saving(self, window: str) -> int:
        """Bytes that the toxic dictionary saves, at most ``MAX_SAVING``."""
        data = _LEAD + _framed(window)
        return min(max(len(self.alone.compress(data)) - len(self.both.compress(data)), 0), MAX_SAVING)

    def evidence(self, own: list[str]) -> tuple[float, int]:
        """Summed evidence of a text's windows, and their number."""
        if len(self.known) > KNOWN_WINDOWS:
            self.known.clear()
        for window in set(own).difference(self.known):
            self.known[window] = self.model.evidence[self.saving(window)]
        return math.fsum(map(self.known.__getitem__, own)), len(own)

    def score(self, text: str | None) -> float:
        return _chance(np.dot(self.model.weights, _features(*self.evidence(windows(text)))))


def _distinct(texts: list[list[str]]) -> list[bool]:
    """Whether each text is the first of its near copies.  Near copies agree in one
    of four smallest hashes of their runs of three words; copies of one toxic text
    would else pass its chance words off as typical."""
    seen: list[set[int]] = [set() for _ in range(4)]
    first = []
    for words in texts:
        runs = [" ".join(words[i:i + 3]).encode("utf-8", "replace") for i in range(max(1, len(words) - 2))]
        hashes = np.fromiter(map(zlib.crc32, runs), np.uint32, len(runs))
        least = [int((hashes * np.uint32(2654435761 + 2 * 40503 * k)).min()) for k in range(len(seen))]
        first.append(not any(low in known for low, known in zip(least, seen)))
        for low, known in zip(least, seen):
            known.add(low)
    return first


def _features(found: float, size: int) -> tuple[float, float, float]:
    return 1.0, math.copysign(math.log1p(abs(found)), found), math.log1p(size)


def _chance(logit: float) -> float:
    return 1 / (1 + math.exp(-min(max(logit, -30.0), 30.0)))


def _content(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """A trained dictionary without its tables: its text follows the three
    offsets that every new dictionary starts from."""
    data = dictionary.as_bytes()
    start = b"".join(n.to_bytes(4, "little") for n in (1, 4, 8))
    return data[data.index(start) + len(start):].lstrip(b"\0")


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (y - p) - 1e-2 * weights)
    return weights


def learn(texts: list[str], toxic: list[bool]) -> ToxicityModel | None:
    """Train on two texts of three and calibrate on the others, near copies aside.  Without enough
    text of both kinds there is no model."""
    parts: dict[tuple[bool, bool], list[list[str]]] = {(kind, part): [] for kind in (False, True) for part in (False, True)}
    cut = [windows(t) for t in texts]
    kept = [(own, kind) for own, kind, first in zip(cut, toxic, _distinct(cut)) if first]
    for i, (own, kind) in enumerate(kept):
        parts[kind, i % 3 == 0].append(own)
    count = {kind: Counter(w for own in parts[kind, False] for w in set(own)) for kind in (False, True)}
    size = {kind: max(1, len(parts[kind, False])) for kind in (False, True)}
    typical = sorted((n, w) for w, n in count[True].items()
                     if n >= MIN_TEXTS and n * size[False] >= MIN_RATIO * count[False][w] * size[True])
    if not typical or not count[False]:
        return None
    # The text nearest to the end of a dictionary is the cheapest to refer to.
    bad = b"".join(_framed(w) for _, w in typical)[-2**15:]
    plain = [_framed(w) for own in parts[False, False] for w in own]
    try:
        good = _content(zstandard.train_dictionary(ORDINARY_BYTES, plain, k=64, d=6))
    except zstandard.ZstdError:  # too little text to train on
        good = b"".join(dict.fromkeys(plain))[-ORDINARY_BYTES:]
    # What toxic text would make cheaper in ordinary text too, both have.
    trial = Scorer(ToxicityModel(good, bad, (), (0, 0, 0)))
    shared = sorted((n, w) for w, n in count[False].items() if trial.saving(w) >= 2)[-ADDED_WINDOWS:]
    good = b"".join(_framed(w) for _, w in shared) + good

    savings = {kind: Counter() for kind in (False, True)}
    trial = Scorer(ToxicityModel(good, bad, (), (0, 0, 0)))
    for kind, counts in savings.items():
        for window, n in Counter(w for own in parts[kind, True] for w in own).items():
            counts[trial.saving(window)] += n
    total = {kind: sum(counts.values()) + MAX_SAVING + 1 for kind, counts in savings.items()}
    evidence = tuple(math.log((savings[True][s] + 1) / total[True] * total[False] / (savings[False][s] + 1)) if s else 0.0
                     for s in range(MAX_SAVING + 1))
    scorer = Scorer(ToxicityModel(good, bad, evidence, (0, 0, 0)))
    rows = [(kind, *_features(*scorer.evidence(own))) for kind in (False, True) for own in parts[kind, True]]
    table = np.array(rows, float)
    return ToxicityModel(good, bad, evidence, tuple(map(float, _logistic(table[:, 1:], table[:, 0]))))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", seed: int = 1) -> ToxicityModel | None:
    """Learn from a bounded random sample of labelled texts: about
    ``SAMPLE_TEXTS`` of each kind, ``SAMPLE_CHARS`` characters of each.

    ``labels`` has a label, 0 or 1, for some of the ids; other labels are ignored,
    and so are texts that are null.  An id with both labels counts as toxic.
    Labels are drawn first, so the sample is all that is sent to the tasks and
    taken from them.
    """
    known = (labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("kind"))
                   .where("doc is not null and kind in (0, 1)").groupBy("doc").agg(F.max("kind").alias("kind")))
    counts = {r["kind"]: r["n"] for r in known.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    shares = F.create_map(*[x for kind, n in counts.items()
                            for x in (F.lit(kind), F.lit(min(1.0, SAMPLE_TEXTS[kind] / n)))])
    drawn = known.where(F.pmod(F.xxhash64("doc", F.lit(seed)), F.lit(2**30)) < shares[F.col("kind")] * 2**30)
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    sample = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
                  .join(F.broadcast(drawn), "doc")
                  .select("kind", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))
                  .distinct().collect())
    sample = sorted((r["text"], bool(r["kind"])) for r in sample)
    return learn([text for text, _ in sample], [kind for _, kind in sample])


def toxicity_column(model: ToxicityModel | None, text: Column) -> Column:
    """How likely each whole text is toxic, from 0 to 1.  A missing text counts
    as empty.  Without a model all texts score 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model and Scorer(model)
        for texts in batches:
            yield pd.Series([scorer.score(t) if scorer else 0.0 for t in texts], dtype=float)

    return score(text)
