"""Brute-force reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np

Row = tuple[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def build_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def jaccard_groups(
    rows: list[Row], width: int = 5, threshold_pct: int = 80
) -> list[tuple[int, ...]]:
    lowercased = [(text or "").encode().lower().decode() for _, text in rows]
    shingle_sets = [build_shingles(split_words(text), width) for text in lowercased]
    inverted_index = defaultdict(list)
    adjacency = [[] for _ in rows]
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            row for s in shingles for row in inverted_index[s]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                adjacency[i].append(j)
                adjacency[j].append(i)
        for shingle in shingles:
            inverted_index[shingle].append(i)
    component_ids = {}
    for root in sorted(range(len(rows)), key=lambda row: rows[row][0]):
        stack = [root]
        while stack:
            if (row := stack.pop()) not in component_ids:
                component_ids[row] = rows[root][0]
                stack += adjacency[row]
    return sorted(
        (rows[n][0], len(shingle_sets[n]), component_ids[n], len(adjacency[n]))
        for n in range(len(rows))
    )


def remove_repeated_spans(
    rows: list[Row], width: int = 35
) -> list[tuple[int, int, list[str]]]:
    """Return each row's ID, its word count, and the words not covered by a repeated window."""
    tokenized = [split_words(text) for _, text in rows]
    windows = [
        [" ".join(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        removed = {
            pos + offset
            for pos, w in enumerate(doc_windows)
            if counts[w] > 1
            for offset in range(width)
        }
        result.append(
            (
                doc_id,
                len(words),
                [w for pos, w in enumerate(words) if pos not in removed],
            )
        )
    return sorted(result)


def find_contamination(
    rows: list[Row], items: list[Row], threshold_pct: int = 80
) -> dict[tuple[int, int], float]:
    def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
        return build_shingles(re.findall(r"[^\W_]+", (text or "").lower()))

    benchmark = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := extract_shingles(text))
    ]
    matches = {}
    for doc_id, text in rows:
        doc_shingles = extract_shingles(text)
        for item_id, item_shingles in benchmark:
            if 100 * len(item_shingles & doc_shingles) >= threshold_pct * len(
                item_shingles
            ):
                containment = len(item_shingles & doc_shingles) / len(item_shingles)
                matches[doc_id, item_id] = max(
                    containment, matches.get((doc_id, item_id), 0)
                )
    return matches


def compute_recall(
    results: list[tuple], rows: list[tuple], query_ids: range, k: int = 10
) -> float:
    """Validate the ranks and scores in `results` and return recall@k against an exact search."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    assert [row[:2] for row in results] == list(product(query_ids, range(1, k + 1)))
    hits = 0
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        distance_by_id = dict(
            zip(ids[ids != query_id].tolist(), distances[ids != query_id].tolist())
        )
        retrieved = [
            (score, vec_id) for _, _, vec_id, score in results[i * k : (i + 1) * k]
        ]
        assert retrieved == sorted(retrieved)
        assert all(
            abs(score - distance_by_id[vec_id]) < 1e-12 for score, vec_id in retrieved
        )
        nearest = sorted(
            distance_by_id, key=lambda vec_id: (distance_by_id[vec_id], vec_id)
        )[:k]
        hits += sum(vec_id in nearest for _, vec_id in retrieved)
    return hits / len(results)
