"""Aligned tokens against a plain walk over both tokenizers' tokens.  All texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from lakewarden.llm.token_alignment import align_tokens, link_counts, link_support, text_ranges

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = ["foo", " bar", "\n", "  ", "é", "日本語", " x1", "'s", "<|endoftext|>", "<s>", "\t", "123", "%%", " ", "tokenization", "\x1c", "<0x41>"]
NOT_GIVEN_BACK = "a ▁ b"


def texts() -> list:
    rnd = random.Random(3)
    mixed = ["".join(rnd.choice(PARTS) for _ in range(rnd.choice([3, 30, 300]))) for _ in range(60)]
    return [*mixed, mixed[0], "", None, " ", " a ", NOT_GIVEN_BACK, "long" * 200 + " end"]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """Groups by walking both token lists, for all texts."""
    a, b = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    size = lambda i: 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
    rows = []
    for text in texts():
        groups, open_a, open_b = [], [], []
        if text and text != NOT_GIVEN_BACK:
            left, right = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            at_a = at_b = 0
            while left or right:
                if at_a <= at_b:
                    open_a.append(left.pop(0))
                    at_a += len(a.id_to_token(open_a[-1]))
                else:
                    open_b.append(right.pop(0))
                    at_b += size(open_b[-1])
                if at_a == at_b:
                    groups.append((open_a, open_b))
                    open_a, open_b = [], []
        rows.append((groups, Counter((x, y) for xs, ys in groups for x in xs for y in ys)))
    docs = Counter(pair for _, links in rows for pair in links)
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    line = lambda groups: ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
    return [
        (i, sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), sum(links.values()),
         sum(n for p, n in links.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in links.items()),
         hashlib.sha256(line(groups).encode()).hexdigest() if groups else "")
        for i, (groups, links) in enumerate(rows)
    ]


@pytest.mark.parametrize("range_size", [1 << 18, 50, 7])
def test_groups_and_links_equal_a_plain_walk_at_any_range_size(spark, expected, range_size):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts())], "doc_id long, text string, row long, pairs string")
    aligned = align_tokens(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model", range_size=range_size)
    found = link_support(aligned, link_counts(aligned))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == expected


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_tokens(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    assert link_support(aligned, link_counts(aligned)).count() == 0


def test_ranges_cover_every_byte_once():
    for text in filter(None, texts()):
        for size in (1, 7, 50, 10_000):
            ranges = list(text_ranges(text, size))
            parts = [(" " + words).encode()[skip : skip + n] for words, skip, n in ranges]
            assert b"".join(parts) == (" " + text).encode()
