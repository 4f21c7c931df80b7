"""Aligned tokens against a walk over both token lists.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tripmart.llm import token_alignment
from tripmart.llm.token_alignment import align_tokens, byte_level_tokenizer, piece_tokenizer
from tripmart.llm.tokens import read_definition

WORDS = ["reading", "Übung", "don't", "a", "<|endoftext|>", "</s>", "東京", "x1,y2;", "...", "🙂", "e.g.", "\n", "\t\t", "  ", "thé"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return read_definition(f"{folder}/byte_bpe_50k.json"), file.read()


def _plain(rows: list[tuple[int, str | None]], definition: str, model: bytes) -> list[tuple]:
    """Tokenize whole texts and walk along both lists of tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    a_length, b_length = byte_level_tokenizer(definition).lengths, piece_tokenizer(model).lengths
    found, counts = [], Counter()
    for doc_id, text in rows:
        links, groups, a, b = [], [], [], []
        if text and "▁" not in text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            i = j = at_a = at_b = 0
            while i < len(a):
                end_a, end_b = at_a + a_length[a[i]], at_b + b_length[b[j]]
                links.append((a[i], b[j]))
                if at_a == at_b:
                    groups.append(([], []))
                groups[-1][0].extend([a[i]] if len(groups[-1][0]) == 0 or at_a >= at_b else [])
                groups[-1][1].extend([b[j]] if len(groups[-1][1]) == 0 or at_b > at_a else [])
                i, at_a = (i + 1, end_a) if end_a <= end_b else (i, at_a)
                j, at_b = (j + 1, end_b) if end_b <= end_a else (j, at_b)
        text_form = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(text_form.encode()).hexdigest() if groups else ""))
        counts.update(set(links))
    highest = defaultdict(int)
    for (a_id, _), count in counts.items():
        highest[a_id] = max(highest[a_id], count)
    return sorted((d, a, b, g, len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), h)
                  for d, a, b, g, links, h in found)


@pytest.mark.parametrize("fan_in", [64, 2])
def test_links_and_counts_equal_those_of_a_walk(spark, tokenizers, monkeypatch, fan_in):
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)  # with 2, runs are merged in several rounds
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(WORDS, k=rng.randrange(1, 60)))) for k in range(80)]
    rows += [(90, None), (91, ""), (92, " "), (93, "a ▁ b"), (94, "long " * 20_000), (95, "  two"), (5, rows[5][1]), (96, ",")]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, part int, pairs string").repartition(9)
    got = sorted(map(tuple, align_tokens(documents, *tokenizers, parts=3).collect()))
    assert got == _plain(rows, *tokenizers)
    assert align_tokens(documents.limit(0), *tokenizers).count() == 0
