"""Reference implementations of the operators, using brute force or public tokenizer libraries."""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from kerbside.llm.jobs import RANKS_FILE, TOKENIZER_FILE
from kerbside.llm.tokenizing import resolve_vocabulary_path

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_base_secrets(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def rank_encoding(name=RANKS_FILE):
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name=TOKENIZER_FILE):
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def encode_with_library(text, name=TOKENIZER_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def build_ngram_index(benchmark_items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = terms(text)
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + ngram_size])] |= (
                set() if item_id is None else {str(item_id)}
            )
    return ngram_index


def find_contamination(rows, benchmark_items, ngram_size=10):
    ngram_index = build_ngram_index(benchmark_items, ngram_size)
    for doc_id, text in rows:
        tokens = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[start : start + length])) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[ngram]
        yield doc_id, len(tokens), len(matched_positions), sorted(matched_item_ids)


def count_near_matches(text, benchmark_items, ngram_size, slop):
    tokens_by_position = dict(enumerate(terms(text)))
    total = 0
    for ngram in build_ngram_index(benchmark_items, ngram_size):
        for start in range(-slop, len(tokens_by_position)):
            offsets = [
                next(
                    (
                        offset
                        for offset in range(slop + 1)
                        if tokens_by_position.get(start + position + offset) == word
                    ),
                    None,
                )
                for position, word in enumerate(ngram)
            ]
            total += None not in offsets and min(offsets) == 0 < max(offsets)
    return total


def shingles(text, shingle_size):
    tokens = words(lowercase_ascii(text))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def find_near_duplicate_groups(rows, shingle_size, min_jaccard_percent):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_jaccard_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for index, (doc_id, _) in enumerate(rows):
        min_doc_id = min(
            (
                rows[member][0]
                for member in components[index]
                if rows[member][0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingle_sets[index]), min_doc_id, degrees[index]
