"""Plain-Python statements of the text and folder similarity rules, for checking the Spark jobs."""

from __future__ import annotations

import itertools

import regex

WORD = regex.compile(r"[\p{L}\p{N}]+")


def words(content: bytes):
    text = content.decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    return WORD.findall(text.lower())


def shingles(content: bytes, k: int = 5):
    w = words(content)
    if not w:
        return set()
    if len(w) < k:
        return {" ".join(w)}
    return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)}


def jaccard(a: set, b: set) -> float:
    if not a and not b:
        return 0.0
    return len(a & b) / len(a | b)


def per_entry(rows):
    best = {}
    for entry_id, content in rows:
        if entry_id not in best or content < best[entry_id]:
            best[entry_id] = content
    return best


def similar_pairs(rows, threshold=0.9):
    files = per_entry(rows)
    sh = {e: shingles(c) for e, c in files.items()}
    out = {}
    for a, b in itertools.combinations(sorted(files), 2):
        if files[a] == files[b]:
            continue
        j = jaccard(sh[a], sh[b])
        if j >= threshold:
            out[(a, b)] = j
    return out, files, sh


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}
