"""Language identification of mixed-language text with a linear-chain
conditional random field.

Every word gets a label.  Its score for a language is the sum of learned
weights of its affixes, letter n-grams and the word itself; learned
transitions tie it to its neighbours; the forward-backward algorithm turns
both into the probability of each language at each word.  A document's
language is the one with the largest mean probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# The training sample: about so many labelled documents of each language, and
# so many characters from a random place of each.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 1500
# Words of a training sequence, half of which change language once.
SEQUENCE_WORDS = 48
EPOCHS = 8

NGRAMS = (2, 3, 4)
TABLE_BITS = 16
BLOCK_WORDS = 64
# Bytes of text handled at once: bounds a task's memory.
CHUNK_BYTES = 1_000_000
_SPACE = 32
_IS_WORD_BYTE = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def _slots(values: np.ndarray, salt: int) -> np.ndarray:
    """Rows of the weight table for hashed features."""
    mixed = (values + np.uint32(salt * 0x9E3779B1 % 2**32)) * np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - TABLE_BITS)


def cut_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The words of a lower-case text, each after one space, and where each
    began in the text.  A word is a run of letters."""
    raw = np.frombuffer(text, np.uint8)
    inside = _IS_WORD_BYTE[raw]
    first = inside & ~np.concatenate(([False], inside[:-1]))
    begins = np.flatnonzero(first)
    words = np.insert(raw[inside], np.cumsum(inside)[begins] - 1, _SPACE)
    return words, begins


def word_features(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For spaced words: where each starts, the n-gram features at each letter
    (those with a space are prefixes and suffixes), and each word's own."""
    starts = np.flatnonzero(words == _SPACE)
    member = np.cumsum(words == _SPACE)
    letters = words.astype(np.uint32)
    grams = []
    code = letters.copy()
    for n in range(1, max(NGRAMS)):
        following = np.full(len(letters), _SPACE, np.uint32)
        same = member[n:] == member[:-n]
        following[:-n][same] = letters[n:][same]
        code = code * np.uint32(257) + following
        if n + 1 in NGRAMS:
            grams.append(_slots(code, n))
    place = np.arange(len(words)) - starts[member - 1]
    powers = np.multiply.accumulate(np.full(place.max(initial=0) + 1, 1_000_003, np.uint32))
    whole = np.add.reduceat(letters * powers[place], starts, dtype=np.uint32) if len(starts) else letters
    return starts, grams, _slots(whole, 99)


def word_scores(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each language."""
    starts = np.flatnonzero(words == _SPACE)
    scores = np.empty((len(starts), weights.shape[1]), np.float32)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + CHUNK_BYTES)))
        part = words[starts[done]: starts[upto] if upto < len(starts) else len(words)]
        begins, grams, whole = word_features(part)
        total = weights[grams[0]]
        for slots in grams[1:]:
            total += weights[slots]
        scores[done:upto] = np.add.reduceat(total, begins, axis=0) + weights[whole]
        done = upto
    return scores


def _scaled(values: np.ndarray) -> np.ndarray:
    axes = tuple(range(1, values.ndim))
    return values / values.max(axis=axes, keepdims=True)


def run_chain(emit: np.ndarray, valid: np.ndarray, trans: np.ndarray, entry: np.ndarray,
              leave: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages at each word of equally long sequences,
    each up to a factor.  Places that aren't ``valid`` pass messages on."""
    ahead, back = np.empty_like(emit), np.empty_like(emit)
    state = entry
    for t in range(emit.shape[1]):
        state = np.where(valid[:, t, None], _scaled((state @ trans) * emit[:, t]), state)
        ahead[:, t] = state
    state = leave
    for t in range(emit.shape[1] - 1, -1, -1):
        back[:, t] = state
        state = np.where(valid[:, t, None], _scaled((emit[:, t] * state) @ trans.T), state)
    return ahead, back


def document_posteriors(scores: np.ndarray, lengths: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """Mean probability of each language over the words of each document.

    Documents are cut into blocks.  One pass multiplies up each block's
    transfer matrix, a second runs over the blocks of each document, and a
    third runs inside all blocks at once from the exact messages at their ends.
    """
    size = scores.shape[1]
    emit_all = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + 1e-12
    blocks = -(-lengths // BLOCK_WORDS)
    first = np.cumsum(blocks) - blocks
    doc = np.repeat(np.arange(len(lengths)), lengths)
    within = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row, col = first[doc] + within // BLOCK_WORDS, within % BLOCK_WORDS
    emit = np.ones((blocks.sum(), BLOCK_WORDS, size))
    valid = np.zeros(emit.shape[:2], bool)
    emit[row, col], valid[row, col] = emit_all, True

    through = np.broadcast_to(np.eye(size), (len(emit), size, size))
    for t in range(BLOCK_WORDS):
        through = np.where(valid[:, t, None, None], _scaled((through @ trans) * emit[:, t, None]), through)
    entry, leave = np.ones((2, len(emit), size))
    for k in range(1, blocks.max(initial=0)):
        at = first[blocks > k] + k
        entry[at] = _scaled(np.einsum("bi,bij->bj", entry[at - 1], through[at - 1]))
        last = (first + blocks)[blocks > k] - k
        leave[last - 1] = _scaled(np.einsum("bij,bj->bi", through[last], leave[last]))
    ahead, back = run_chain(emit, valid, trans, entry, leave)
    chance = (ahead * back)[row, col]
    chance /= chance.sum(axis=1, keepdims=True)
    sums = np.stack([np.bincount(doc, chance[:, j], len(lengths)) for j in range(size)], axis=1)
    return sums / np.maximum(lengths, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Learned weights: ``weights`` by feature and language, and ``transitions``
    from the language of a word to that of the next."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its mean probability for each text; ``und`` and 0 for a
        text that is missing or has no letter."""
        told = [UNKNOWN] * len(texts)
        sure = np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        while known:
            size, n = 0, 0
            while n < len(known) and size < CHUNK_BYTES:
                size, n = size + len(texts[known[n]]), n + 1
            part, known = known[:n], known[n:]
            coded = [texts[i].lower().encode("utf-8", "replace") for i in part]
            words, begins = cut_words(b" ".join(coded))
            ends = np.cumsum([len(c) + 1 for c in coded])
            lengths = np.diff(np.searchsorted(begins, ends), prepend=0)
            mean = document_posteriors(word_scores(words, self.weights), lengths, np.exp(self.transitions))
            sure[part] = np.minimum(mean.max(axis=1), 1.0)
            for i, best in zip(part, mean.argmax(axis=1)):
                told[i] = self.languages[best]
        return told, sure


def _sequences(texts: list[list[bytes]], rng: np.random.Generator) -> tuple[list[bytes], np.ndarray]:
    """Training sequences of words with their labels.  Every other one goes on
    in another language from a random word on, as code-switched text does."""
    runs = []
    for label, own in enumerate(texts):
        for text in own:
            words = bytes(cut_words(text)[0]).split()
            runs += [(label, words[k:k + SEQUENCE_WORDS]) for k in range(0, len(words) - SEQUENCE_WORDS + 1, SEQUENCE_WORDS)]
            if 0 < len(words) < SEQUENCE_WORDS:
                runs.append((label, (words * SEQUENCE_WORDS)[:SEQUENCE_WORDS]))
    order = rng.permutation(len(runs))
    rows, labels = [], np.empty((len(runs), SEQUENCE_WORDS), np.int64)
    for i, at in enumerate(order):
        label, words = runs[at]
        labels[i] = label
        if i % 2:
            cut = int(rng.integers(1, SEQUENCE_WORDS))
            other, tail = runs[order[i - 1]]
            words = words[:cut] + tail[cut:]
            labels[i, cut:] = other
        rows.append(b" " + b" ".join(words))
    return rows, labels


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       seed: int = 1) -> LanguageModel:
    """Learn from a bounded random sample of labelled texts: about
    ``SAMPLE_DOCS`` of each language, ``SAMPLE_CHARS`` characters of each.

    Rows without a text or label are ignored.  The sample depends only on the
    texts and labels.  Without any labelled text, the model knows no language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel((), np.zeros((1, 0)), np.zeros((0, 0)))
    shares = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, SAMPLE_DOCS / n)))])
    draw = F.xxhash64("text", F.lit(seed))
    place = F.pmod(draw, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    sample = (rows.where(F.pmod(draw, F.lit(2**30)) < shares[F.col("lang")] * 2**30)
                  .select("lang", F.lower(F.substring("text", place, F.lit(SAMPLE_CHARS))).alias("text"))
                  .distinct().collect())
    languages = tuple(sorted(counts))
    texts = [sorted(r["text"].encode() for r in sample if r["lang"] == lang) for lang in languages]
    return _learn(languages, texts, np.random.default_rng(seed))


def _learn(languages: tuple[str, ...], texts: list[list[bytes]], rng: np.random.Generator) -> LanguageModel:
    """Maximum likelihood by gradient steps scaled for each weight (AdaGrad)."""
    size = len(languages)
    rows, labels = _sequences(texts, rng)
    weights, trans = np.zeros((2**TABLE_BITS, size), np.float32), np.zeros((size, size))
    seen_w, seen_t = np.full_like(weights, 1e-2), np.full_like(trans, 1.0)
    identity = np.eye(size)
    for _ in range(EPOCHS):
        for at in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            if not len(at):
                continue
            starts, grams, whole = word_features(np.frombuffer(b"".join(rows[i] for i in at), np.uint8))
            total = sum(weights[slots] for slots in grams)
            scores = (np.add.reduceat(total, starts, axis=0) + weights[whole]).reshape(len(at), -1, size)
            emit = np.exp(scores - scores.max(axis=2, keepdims=True)).astype(np.float64) + 1e-12
            step = np.exp(trans)
            ahead, back = run_chain(emit, np.ones(emit.shape[:2], bool), step, *np.ones((2, len(at), size)))
            chance = ahead * back
            chance /= chance.sum(axis=2, keepdims=True)
            truth = identity[labels[at]]
            error = (truth - chance).reshape(-1, size).astype(np.float32)
            # Chance of each pair of labels at neighbouring words.
            pairs = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            push_t = (np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:]) - pairs.sum(axis=(0, 1))) / len(at)
            owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(grams[0])))
            slots = np.concatenate([*grams, whole])
            errors = np.concatenate([*[error[owner]] * len(grams), error])
            push_w = np.stack([np.bincount(slots, errors[:, j], 2**TABLE_BITS) for j in range(size)], axis=1) / len(at)
            push_w = (push_w - 1e-5 * weights).astype(np.float32)
            seen_w += push_w**2
            seen_t += push_t**2
            weights += 0.2 * push_w / np.sqrt(seen_w)
            trans += 0.2 * push_t / np.sqrt(seen_t)
    return LanguageModel(languages, weights, trans)


def language_column(model: LanguageModel, text: Column) -> Column:
    """``lang`` and ``score`` (0 to 1) of each whole text, as one struct."""

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = model.predict(texts.tolist())
            yield pd.DataFrame({"lang": lang, "score": score})

    return identify(text)
