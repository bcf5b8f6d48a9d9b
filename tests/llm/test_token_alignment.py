"""Token alignment against a plain merge of both token lists. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from cabflow.llm.token_alignment import align_tokens, byte_level_vocabulary, piece_vocabulary, possible_links, rate_links

TEXTS = ["Hello wonderful world, hello again", "hello  double  spaces \t and\nlines ", "", None, "▁ a mark", "naïve Ελλάδα 東京 \U0001f600",
         "<|endoftext|> and <s> are text", " leading", "x", "word " * 5000, "no-spaces" * 2000, "Hello wonderful world, hello again", "a\x00b 　 c"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain(texts, json_a, model_b):
    """Tokenize whole texts and compare all token ends."""
    a, b = tokenizers.Tokenizer.from_str(json_a), sentencepiece.SentencePieceProcessor(model_proto=model_b)
    a.encode_special_tokens = True
    bytes_a, bytes_b = byte_level_vocabulary(json_a), piece_vocabulary(b)
    out, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a[i] for i in ids_a) != whole or b"".join(bytes_b[i] for i in ids_b) != whole:
            out.append((0, 0, "", []))
            continue
        ends = []
        for ids, vocabulary in ((ids_a, bytes_a), (ids_b, bytes_b)):
            at, places = 0, {}
            for k, i in enumerate(ids):
                at += len(vocabulary[i])
                places[at] = k
            ends.append(places)
        links, groups, last = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            links.append((ids_a[i], ids_b[j]))
            groups.append(",".join(map(str, ids_a[last[0]:i + 1])) + "|" + ",".join(map(str, ids_b[last[1]:j + 1])))
            last = (i + 1, j + 1)
        counts.update(links)
        out.append((len(ids_a), len(ids_b), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for n_a, n_b, digest, links in out]


def test_alignment_equals_a_plain_merge(spark, files):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "null id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, links string").repartition(4)
    rated = rate_links(align_tokens(docs, *files).checkpoint(), *files)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rated.collect()}
    assert got == dict(zip([*range(len(TEXTS)), None], plain([*TEXTS, "null id"], *files)))
    assert got[9][0] > 5000 and got[4] == got[3] == got[2] == (0, 0, 0, 0, 0, 0, "")


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert rate_links(align_tokens(docs, *files).checkpoint(), *files).collect() == []


def test_possible_links_are_bounded_by_the_vocabularies(files):
    a = byte_level_vocabulary(files[0])
    b = piece_vocabulary(sentencepiece.SentencePieceProcessor(model_proto=files[1]))
    assert len(possible_links(a, b)) < sum(map(len, a)) + 2 * sum(map(len, b))
