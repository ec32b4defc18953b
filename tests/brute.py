"""Small, independent re-statements of the feature and model rules in plain Python and NumPy."""

from __future__ import annotations

import math
import re

import numpy as np

ASCII_PUNCT_OR_SPACE = re.compile(r"[!-/:-@\[-`{-~ \t\n\x0b\x0c\r]+")


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86_32 of ``data`` as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(token: str, n: int = 1 << 14) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def word_tokens(text: str) -> list[str]:
    return [t for t in ASCII_PUNCT_OR_SPACE.split(text.lower()) if t]


def features(docs: dict, fit_ids, stop_words, hash_bits: int = 14):
    """docs: id -> (subject, body).  Returns id -> {index: value} with length last."""
    n_buckets = 1 << hash_bits
    counts = {}
    for i, (subject, body) in docs.items():
        toks = [t for t in word_tokens((subject or "") + " " + (body or "")) if t not in stop_words]
        c = {}
        for t in toks:
            b = bucket(t, n_buckets)
            c[b] = c.get(b, 0) + 1
        counts[i] = c
    df = {}
    for i in fit_ids:
        for b in counts[i]:
            df[b] = df.get(b, 0) + 1
    n = len(fit_ids)
    out = {}
    for i, c in counts.items():
        v = {b: cnt * math.log((n + 1) / (df.get(b, 0) + 1)) for b, cnt in c.items()}
        v = {b: x for b, x in v.items() if x != 0}
        length = len(docs[i][1] or "")
        if length:
            v[n_buckets] = float(length)
        out[i] = v
    return out


def naive_bayes(vectors: dict, labels: dict, train_ids, width: int):
    s = np.zeros((2, width))
    nc = np.zeros(2)
    for i in train_ids:
        c = int(labels[i])
        nc[c] += 1
        for j, x in vectors[i].items():
            s[c, j] += x
    theta = np.log((s + 1.0) / (s.sum(axis=1, keepdims=True) + width))
    with np.errstate(divide="ignore"):
        prior = np.log(nc / nc.sum())
    return prior, theta


def nb_predict(prior, theta, vector: dict) -> float:
    score = prior.copy()
    for j, x in vector.items():
        score += x * theta[:, j]
    return 1.0 if score[1] > score[0] else 0.0
