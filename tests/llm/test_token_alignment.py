"""Token alignment against a plain version that handles one token at a time."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from pricelens.llm import token_alignment
from pricelens.llm.tokens import byte_symbols

# Made-up texts with odd characters and spaces, some of which a vocabulary cannot spell.
TEXTS = [
    None,
    "",
    " ",
    "plain words, then 12345 numbers",
    "plain words",
    "  two  spaces \n\n\t tabs  ",
    "한국어 漢字 Straße ½ 👍🏽 é",
    "a▁b",
    "<|endoftext|> <s> </s> <0x41> <unk>",
    "x" * 500 + " " + "-=" * 300,
    "plain words, then 12345 numbers",
    "\x00 \x7f ﻿​",
]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {s: b for b, s in enumerate(byte_symbols())}

    def piece_bytes(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in whole.id_to_token(i))) for i in whole.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in pieces.encode(text or "")]
        groups = []
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            a_end = b_end = 0
            a, b = a[::-1], b[::-1]
            while a:
                group = ([], [])
                while not group[0] or a_end != b_end:
                    if a_end <= b_end:
                        i, t = a.pop()
                        a_end += len(t)
                        group[0].append(i)
                    else:
                        i, t = b.pop()
                        b_end += len(t)
                        group[1].append(i)
                groups.append(group)
        found.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in found]
    documents = Counter(pair for of_text in links for pair in of_text)
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    rows = []
    for groups, of_text in zip(found, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        n_best = sum(n for pair, n in of_text.items() if documents[pair] == best[pair[0]])
        figures = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), of_text.total()
        rows.append((*figures, n_best, sum(n * documents[pair] for pair, n in of_text.items()), digest))
    return rows


def test_alignment_equals_the_plain_version(spark):
    expected = plain_alignment(TEXTS)
    assert sum(r[0] > 0 for r in expected) > 6 and expected[7][0] == 0
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int, row int").repartition(3)
    for frequent in (1 << 20, 5, 0):
        found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_documents(docs, os.environ["TOKENIZER_DIR"], frequent).collect()}
        assert [found[i] for i in range(len(TEXTS))] == expected


def test_repeated_rows_count_each(spark):
    rows = [(None, "one text"), (1, "one text"), (1, "one text")]
    found = token_alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).collect()
    assert {(r.n_links, r.n_best, r.count_sum) for r in found} == {(2, 2, 6)} and len(found) == 3
    assert token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).count() == 0
