"""Brute-force reference implementations of the corpus jobs in plain, unoptimized Python."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

LICENSE_PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def license_phrases(text):
    words = normalized_words(text)
    matches = [
        (i, label)
        for label, phrase in LICENSE_PHRASES.items()
        for i, window in enumerate(ngrams(words, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def known_secrets(text, assign_group=0):
    text = text or ""
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    matches = {
        "assign": [m.span(assign_group) for m in assignments if len(m[2]) >= 12],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted(
        (a, i, kind, b) for i, kind in enumerate(matches) for a, b in matches[kind]
    )
    counts = {f"n_{kind}": len(kind_spans) for kind, kind_spans in matches.items()}
    return counts | {
        "base_sha256": digest(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
    }


def text_counts(text):
    words = split_on_whitespace(text)
    lines = [x for x in (text or "").split("\n") if split_on_whitespace(x)]
    trigrams = ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def unigram_scores(texts):
    tokens = {
        i: [*split_on_whitespace(ascii_lower(text)), None] for i, text in texts.items()
    }
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(token for i in texts if not held_out[i] for token in tokens[i])
    total = counts.total()
    return {
        i: {
            "held_out": held_out[i],
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[x] + 1) / (total + len(counts) + 1))
                for x in doc_tokens
            ),
        }
        for i, doc_tokens in tokens.items()
    }


def near_duplicates(texts, shingle_size):
    shingles, inverted_index = {}, defaultdict(list)
    for i, text in sorted(texts.items()):
        words = split_on_whitespace(ascii_lower(text))
        shingles[i] = (
            set(ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
        for shingle in shingles[i]:
            inverted_index[shingle].append(i)
    components = {i: i for i in texts}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            low, high = sorted((components[a], components[b]))
            components = {
                i: low if root == high else root for i, root in components.items()
            }
    return {
        i: {"n_shingles": len(shingles[i]), "component_id": root, "kept": root == i}
        for i, root in components.items()
    }


def contamination(texts, benchmark_items, window=13):
    items_by_phrase = defaultdict(set)
    for item_id, text in benchmark_items:
        words = normalized_words(text)
        for phrase in ngrams(words, min(window, len(words))) if words else ():
            items_by_phrase[phrase].add(str(item_id))
    phrase_lengths = set(map(len, items_by_phrase))

    def build_report(text):
        words = normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in phrase_lengths:
            for i, phrase in enumerate(ngrams(words, length)):
                if phrase in items_by_phrase:
                    hit_positions.update(range(i, i + length))
                    matched_ids |= items_by_phrase[phrase]
        return {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "n_items": len(matched_ids),
            "items_sha256": digest(sorted(matched_ids)),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(words),
        }

    return {i: build_report(text) for i, text in texts.items()}


def duplicate_ngram_words(texts, n):
    """Return each document's word positions covered by an n-gram from a lower-ID document."""
    seen, covered = set(), {}
    for i, text in sorted(texts.items()):
        hashes = [
            hash(ngram) for ngram in ngrams(split_on_whitespace(ascii_lower(text)), n)
        ]
        covered[i] = {
            start + k for start, h in enumerate(hashes) if h in seen for k in range(n)
        }
        seen.update(hashes)
    return covered


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def fuzzy_match_pairs(
    texts: list[list[str]], window_size: int, max_edits: int
) -> set[tuple[int, int]]:
    """Return the (later, earlier) index pairs of texts that share a fuzzy match.

    A pair matches if a span of ``window_size`` words in the later text is within ``max_edits``
    word edits of some span in the earlier text.
    """

    def min_edit_distance(window: list[str], source: list[str]) -> int:
        row = [0] * (len(source) + 1)
        for word in window:
            prev_row, row = row, [row[0] + 1]
            for j, source_word in enumerate(source):
                row.append(
                    min(
                        prev_row[j] + (word != source_word),
                        prev_row[j + 1] + 1,
                        row[-1] + 1,
                    )
                )
        return min(row)

    def has_fuzzy_match(
        text: list[str], source: list[str], source_vocab: set[str]
    ) -> bool:
        windows = (
            text[i : i + window_size] for i in range(len(text) - window_size + 1)
        )
        is_candidate = (
            sum(map(source_vocab.__contains__, text)) >= window_size - max_edits
        )
        return is_candidate and any(
            min_edit_distance(window, source) <= max_edits for window in windows
        )

    vocabs = list(map(set, texts))
    pairs = (
        (later, earlier) for later in range(len(texts)) for earlier in range(later)
    )
    return {(a, b) for a, b in pairs if has_fuzzy_match(texts[a], texts[b], vocabs[b])}
