"""Links between two tokenizers' tokens, against a plain version that tokenizes whole texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from playfacts.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def plain(rows):
    """The whole result, from sets of token ends."""
    left, right = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    left.encode_special_tokens = True
    signs, texts, holders = token_alignment.byte_of_sign(), [], Counter()
    for _, text in rows:
        a, b = left.encode(" " + (text or ""), add_special_tokens=False).ids, right.encode(text or "")
        bytes_a = [bytes(signs[c] for c in left.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(right.id_to_piece(i)[3:-1], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            texts.append(None)
            continue
        ends = [list(accumulate(map(len, x))) for x in (bytes_a, bytes_b)]
        groups, at = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(cut, at[k]) + 1 for k, e in enumerate(ends)]
            groups.append((a[at[0] : to[0]], b[at[1] : to[1]]))
            at = to
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        holders.update(links.keys())
        texts.append((len(a), len(b), groups, links))
    most = Counter()
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    out = []
    for (doc, _), found in zip(rows, texts, strict=True):
        if not found:
            out.append((doc, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = found
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((doc, n_a, n_b, len(groups), sum(links.values()), sum(n for link, n in links.items() if holders[link] == most[link[0]]),
                    sum(n * holders[link] for link, n in links.items()), hashlib.sha256(written.encode()).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(3)
    syllables = ["the", "an", "Stra", "ße", "ció", "n", "é", "漢字", "🙂", "don't", "1999", "=====", " ", "ing", "Ж", "x"]
    gaps = [" ", " ", " ", "", "", "  ", "\n", "\n\n ", "\t", "　 ", ". "]
    return ["".join(rng.choice(syllables) + rng.choice(gaps) for _ in range(rng.randrange(1, 120))) for _ in range(150)]


ODD = [None, "", " ", "   ", "\n", " a", "a ", "a▁b", "word <|endoftext|> </s> <0x41> end", "é", "   word", "café  au lait", "🙂" * 40, "\x00x", "=" * 300, "don't  ", "\r\n\r\n x"]


@pytest.mark.parametrize("block_bytes", [300, token_alignment.BLOCK_BYTES])
def test_alignment_equals_a_plain_one(spark, block_bytes):
    texts = [*ODD, *made_up_texts(), "the end", "the end"]
    rows = [*enumerate(texts), (None, "the end"), (3, "other")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_a int, links string").repartition(3)
    found = token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES, block_bytes).collect()
    key = lambda r: (r[0] is None, r[0], r[-1])
    assert sorted(map(tuple, found), key=key) == sorted(plain(rows), key=key)
    assert token_alignment.align_tokens(docs.where("false"), BYTE_LEVEL, PIECES).collect() == []


def test_a_huge_text_is_aligned_whole(spark):
    text = " ".join(f"word{i % 5000} ünd" for i in range(250_000))
    rows = [(1, text), (2, "ünd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(text) > 3_000_000
    assert sorted(map(tuple, token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect())) == plain(rows)
