"""Brute-force reference implementations of the text operators, using id-to-text dictionaries."""

import re
from collections import Counter
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenize_lowercase(text, pattern=WORD_PATTERN):
    return tuple(pattern.findall((text or "").encode().lower().decode()))


def positions_to_ranges(positions):
    """Merge consecutive positions into sorted, half-open (start, end) ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def deduplicate_substrings(texts, length):
    """Return the byte count, removed ranges and remaining bytes for each document id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data, removed_offsets = (texts[doc_id] or "").encode(), set()
        removed_end = 0
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_offsets.update(range(max(start, removed_end), start + length))
                removed_end = start + length
            seen.add(data[start : start + length])
        remaining_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_offsets
        )
        result[doc_id] = (
            len(data),
            positions_to_ranges(removed_offsets),
            remaining_bytes,
        )
    return result


def build_shingle_sets(texts, n=5):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_lowercase(text)
        shingles[doc_id] = {
            words[i : i + n] for i in range(max(len(words) - n + 1, bool(words)))
        }
    return shingles


def near_duplicates(texts, n=5, min_jaccard_pct=75):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingles = build_shingle_sets(texts, n)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for id_a, id_b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[id_a]), len(shingles[id_b])))
        if (
            min_size
            and 100 * min_size >= min_jaccard_pct * max_size
            and components[id_a] is not components[id_b]
        ):
            n_shared = len(shingles[id_a] & shingles[id_b])
            if 100 * n_shared >= min_jaccard_pct * (min_size + max_size - n_shared):
                merged = components[id_a] | components[id_b]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }


def contamination(texts, benchmark_items, ngram_size=10):
    """Return each document's word count, contaminated word ranges and matching item ids."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = tokenize_lowercase(text, ALPHANUMERIC_WORD_PATTERN)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[i : i + ngram_size], set()).add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = tokenize_lowercase(text, ALPHANUMERIC_WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    matched_positions.update(range(i, i + length))
                    matched_ids |= ngram_index[words[i : i + length]]
        result[doc_id] = (
            len(words),
            positions_to_ranges(matched_positions),
            sorted(matched_ids - {None}),
        )
    return result


def compute_base_metrics(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def strip_boilerplate(pages, max_ratio, min_pages):
    """Return the text of each (site, text) pair with boilerplate lines removed."""
    distinct_pages = {(site, text) for site, text in pages if text is not None}
    pages_per_site = Counter(site for site, _ in distinct_pages)
    pages_per_line = Counter(
        (site, line) for site, text in distinct_pages for line in set(text.split("\n"))
    )

    def should_keep(site, line):
        count = pages_per_line[site, line]
        return (
            not WORD_PATTERN.search(line)
            or count < min_pages
            or count / pages_per_site[site] <= max_ratio
        )

    return [
        (
            None
            if text is None
            else "\n".join(line for line in text.split("\n") if should_keep(site, line))
        )
        for site, text in pages
    ]
