"""Token alignment against a plain version that uses the tokenizers directly."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from nearfield.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD_TEXTS = ["a", "The cat sat.", "  two  spaces", "tab\tline\n\nend ", "</s><|endoftext|><unk>", "x▁y", "ﬁ é é ß",
             "中文字符 かな", "🤗 \x00 ​", "aaaa" * 3000, " " * 150_000 + "x", "1234567.89"]


@pytest.fixture(scope="module")
def plain():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(k): k for k in printable}
    letters |= {chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in printable)}

    def groups(text):
        """Pairs of the ids of A and B in each group; none if the bytes differ."""
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        spelled = [[bytes(letters[c] for c in a.id_to_token(k)) for k in ids[0]],
                   [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode()
                    for k in ids[1] for p in [b.id_to_piece(k)]]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            return []
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
        out, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(end) + 1 for e in ends]
            out.append([ids[k][start[k]:stop[k]] for k in (0, 1)])
            start = stop
        return out

    return groups


def brute(rows, groups):
    found = {text: groups(text or "") for _, text in rows}
    counts = Counter((a[-1], b[-1]) for _, text in rows for a, b in found[text])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for i, text in rows:
        links = [(a[-1], b[-1]) for a, b in found[text]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found[text])
        out.append((i, sum(len(a) for a, _ in found[text]), sum(len(b) for _, b in found[text]), len(links), len(links),
                    sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return Counter(out)


def check(spark, rows, groups):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS key", "2 AS n_a", "3 AS id")
    got = token_alignment.align_documents(docs, *FILES)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(tuple(r) for r in got.collect()) == brute(rows, groups)


def test_odd_texts_and_copies(spark, plain):
    # Made-up texts; one has many copies, ids repeat or are missing.
    rows = list(enumerate(ODD_TEXTS)) + [(k, "The cat sat.") for k in range(90, 120)]
    check(spark, rows + [(1, None), (1, ""), (1, "a"), (None, "a"), (7, None)], plain)


def test_given_documents(spark, data_dir, plain):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").limit(150)
    check(spark, [tuple(r) for r in docs.collect()], plain)


def test_no_rows(spark, plain):
    check(spark, [], plain)


def test_slots_tell_the_piece():
    both = token_alignment.Tokenizers(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    x = token_alignment.align(both, ODD_TEXTS)
    a, b = x.a[x.last_a], x.b[x.last_b]
    slot = both.slot(a, b)
    assert token_alignment.piece_of(both, slot).tolist() == b.tolist()
    assert len(set(slot.tolist())) == len(set(zip(a.tolist(), b.tolist())))
