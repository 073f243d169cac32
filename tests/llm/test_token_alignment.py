"""Token alignment against set operations over the libraries' own encodings, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from barlab.llm import token_alignment

TEXTS = [
    None, "", " ", "\n\n a  b\t", "The unbelievable   unbelievers don't re-tokenize 12345.", "naïve café, 東京 ﬁn 🙂🙂", "a ▁ mark",
    "<|endoftext|> and <s> </s> <unk> <0x41>", "ab" * 15_000, " " * 25_000, "é" * 21_000, "x\u0000y", "word " * 3_000, "e\u0301 \ufb01 ½",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text, byte_level, pieces):
    """Token groups of one text by intersecting the sets of ends."""
    to_byte = token_alignment._byte_characters()
    if not text:
        return []
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    spelled_a = [bytes(to_byte[c] for c in byte_level.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
        return []
    a_ends, b_ends = list(accumulate(map(len, spelled_a))), list(accumulate(map(len, spelled_b)))
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    return groups


def test_groups_and_counts_equal_those_of_sets(spark, documents, paths):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("abcdefg  hé.1") for _ in range(rng.randint(1, 300))) for _ in range(60)]
    rows = [*enumerate(texts), (None, TEXTS[4]), (4, TEXTS[4])]
    files = token_alignment.read_tokenizers(*paths)
    aligned = token_alignment.summarise_alignment(documents(rows), files).cache()
    counts = token_alignment.link_counts(aligned)
    found = token_alignment.score_links(aligned, counts).collect()

    byte_level = tokenizers.Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    groups = [plain_groups(text, byte_level, pieces) for _, text in rows]
    pairs = Counter((a[-1], b[-1]) for row in groups for a, b in row)
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(best.get(b, 0), n)
    assert {(r.a, r.b): r.n for r in counts.collect()} == pairs
    expected = []
    for (i, _), row in zip(rows, groups):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in row)
        n = [pairs[a[-1], b[-1]] for a, b in row]
        usual = sum(pairs[a[-1], b[-1]] == best[b[-1]] for a, b in row)
        expected.append((i, len(row), usual, sum(n), hashlib.sha256(text.encode()).hexdigest() if row else ""))
    assert Counter((r.doc_id, r.n_groups, r.n_best, r.count_sum, r.groups_sha256) for r in found) == Counter(expected)
    arrays = token_alignment.align_tokens(documents(rows), files).collect()
    spelled = [[(a, b) for a, b in zip(cut(r.a, r.a_ends), cut(r.b, r.b_ends))] for r in arrays]
    assert sorted(spelled) == sorted(groups)


def cut(ids, ends):
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


def test_an_empty_corpus(documents, paths):
    aligned = token_alignment.summarise_alignment(documents([]), token_alignment.read_tokenizers(*paths))
    assert token_alignment.score_links(aligned, token_alignment.link_counts(aligned)).collect() == []


def test_common_ends_are_found_in_any_interval():
    rng = np.random.default_rng(1)
    for size in range(1, 60):
        a, b = (np.unique(rng.integers(0, 90, size)) for _ in "ab")
        cut = int(rng.integers(0, len(a) + 1))
        first, last = np.array([0, cut]), np.array([cut, len(a)])
        assert a[token_alignment.common_ends(a, b, first, last)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
