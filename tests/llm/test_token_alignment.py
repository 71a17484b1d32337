"""Token alignment against a byte-by-byte version, and corpus counts against a plain recount."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from sluice.llm import token_alignment as ta

TEXTS = ["Hello world, hello again!", "", None, "naïve café 東京 🙂\t\n  two  spaces ", " leads", "<s> <|endoftext|> </s>",
         "a▁b is not spelled", "x" * 3000, "it's 12345 o'clock\r\n", "Hello world, hello again!", "  odd\x00spaces"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _plain(a_ids, b_ids, a_bytes, b_bytes):
    """Groups and links of one text, from sets of byte positions."""
    sides = []
    for ids, of in ((a_ids, a_bytes), (b_ids, b_bytes)):
        at, spans = 0, []
        for i in ids:
            spans.append((i, at, at + len(of[i])))
            at += len(of[i])
        sides.append(spans)
    cuts = sorted({e for *_, e in sides[0]} & {e for *_, e in sides[1]})
    groups = []
    for low, high in zip([0, *cuts], cuts, strict=False):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if low <= s < high) for side in sides))
    links = Counter((a, b) for a, s, e in sides[0] for b, t, f in sides[1] if max(s, t) < min(e, f))
    return ";".join(groups), links


def _expected(files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as vocabulary, open(files[1], "rb") as model:
        a_bytes, b_bytes = ta.ByteLevelTokens(vocabulary.read()).bytes, ta.PieceTokens(model.read()).bytes
    for text in TEXTS:
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        if not text or any(b"".join(of[i] for i in ids) != b" " + text.encode() for ids, of in ((a_ids, a_bytes), (b_ids, b_bytes))):
            a_ids, b_ids = [], []
        yield len(a_ids), len(b_ids), *_plain(a_ids, b_ids, a_bytes, b_bytes)


def test_groups_and_links_match_a_plain_alignment(files):
    with open(files[0], encoding="utf-8") as vocabulary, open(files[1], "rb") as model:
        found = ta.TextAligner(ta.ByteLevelTokens(vocabulary.read()), ta.PieceTokens(model.read())).align(TEXTS).to_pylist()
    for row, (n_a, n_b, groups, links) in zip(found, _expected(files), strict=True):
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, links.total())
        assert {(p["pair"] >> ta.ID_BITS, p["pair"] & (1 << ta.ID_BITS) - 1): p["times"] for p in row["links"]} == dict(links)


def test_overlapping_tokens_form_one_group():
    a, b, a_link, b_link = ta.groups_and_links(np.array([2, 5, 6]), np.array([3, 5, 6]))
    assert a.tolist() == [0, 0, 1] and b.tolist() == [0, 0, 1]
    assert sorted(zip(a_link.tolist(), b_link.tolist(), strict=True)) == [(0, 0), (1, 0), (1, 1), (2, 2)]


@pytest.mark.parametrize("frequent", [0, 20, 10_000])
def test_agreement_counts_rows_that_hold_a_pair(spark, files, frequent):
    # Rows repeat, ids are NULL or the same, and a column has the name of a result.
    docs = spark.createDataFrame([(None if i == 1 else i % 5, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, n_a string")
    found = ta.with_agreement(ta.align(docs, *files, id_col="id"), frequent).collect()
    expected = list(_expected(files))
    held = Counter(pair for *_, links in expected for pair in links)
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    wanted = Counter((None if i == 1 else i % 5, n_a, sum(t for p, t in links.items() if held[p] == most[p[0]]),
                      sum(held[p] * t for p, t in links.items())) for i, (n_a, _, _, links) in enumerate(expected))
    assert Counter((r["id"], r["n_a"], r["n_best"], r["count_sum"]) for r in found) == wanted


def test_no_rows_give_no_alignments(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ta.with_agreement(ta.align(empty, *files)).count() == 0
