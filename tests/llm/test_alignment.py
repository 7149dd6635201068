"""Token alignment against a plain count over rows made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from contrail.llm import alignment, tokens

SCHEMA = "doc_id long, text string, n_a string"
TEXTS = ["The cats sat.", "The cats sat.", " two  blanks\nand a line\t", "naïve café 中文 😀 <|endoftext|> </s>", "under▁score", "", None,
         "x", "1234 5678", "The cats sat. The cats ran!", "\0zero", "a" * 3000]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text, byte_level, pieces):
    """Groups of ids between the places where tokens of both tokenizers end."""
    if not text:
        return []
    alphabet = tokens.byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if b"".join(x for _, x in a) != (" " + text).encode() or b"".join(x for _, x in b) != (" " + text).encode():
        return []
    groups, at_a, at_b, left, right = [], 0, 0, [], []
    while a or b:
        if at_a <= at_b:
            i, x = a.pop(0)
            left, at_a = left + [i], at_a + len(x)
        else:
            i, x = b.pop(0)
            right, at_b = right + [i], at_b + len(x)
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_a_plain_count(spark):
    byte_level, pieces = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    byte_level.encode_special_tokens = True
    groups = [plain_groups(t, byte_level, pieces) for t in TEXTS]
    count = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    found = {r["doc_id"]: r for r in alignment.align_documents(rows, *files()).collect()}
    assert len(found) == len(TEXTS) and groups[4] == [] and len(groups[3]) > 5
    for i, g in enumerate(groups):
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g)), TEXTS[i]
        assert r["count_sum"] == sum(count[a[-1], b[-1]] for a, b in g)
        assert r["n_best"] == sum(count[a[-1], b[-1]] == most[b[-1]] for a, b in g)
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if g else "")


@pytest.mark.parametrize("rows", [[], [(1, None, ""), (1, None, ""), (None, "", "")]])
def test_tables_without_text(spark, rows):
    found = alignment.align_documents(spark.createDataFrame(rows, SCHEMA), *files()).collect()
    assert len(found) == len(rows) and all(r["n_a"] == r["n_best"] == 0 and r["groups_sha256"] == "" for r in found)
