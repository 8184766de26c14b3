"""SimHash fingerprints and their links, against plain versions on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playfacts.llm import fingerprints


def plain_fingerprint(spark, text):
    """The same by Spark's own hash function, one shingle at a time."""
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    found = [w for w in found if w]
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    if not shingles:
        return 0
    hashes = [r.h % (1 << 64) for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits):
    """The least fingerprint that each one reaches."""
    least = {b: b for b in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (a ^ b).bit_count() <= 4 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprints_equal_a_plain_count_of_bits(spark):
    text = "The quick\tbrown  fox\njumps OVER the lazy dog É漢🙂 the end"
    for case in (text, "one", "One two", "a b c d", " ", "", None, text * 3):
        assert fingerprints.fingerprint((case or "").encode()) == plain_fingerprint(spark, case)


def test_components_of_documents(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choice(["ab", "cd", "ef", "gh", "ij"]) + str(rng.randrange(300)) for _ in range(400)) for _ in range(6)]
    texts = [None, *prose, prose[2] + " more", prose[0].upper(), "", "x", prose[4].replace("ab", "AB")]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(None, prose[1], "clash", 0), (None, "alone here", "clash", 0), (3, "y", "clash", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, component_id int")
    found = fingerprints.fingerprint_components(docs).collect()
    assert len(found) == len(rows)
    want = {(i, plain_fingerprint(spark, t)) for i, t, *_ in rows}
    least = plain_components([b for _, b in want])
    for row in found:
        bits = int(row.fingerprint, 16)
        assert (row.doc_id, bits) in want and len(row.fingerprint) == 16
        reached = [i for i, b in want if least[b] == least[bits] and i is not None]
        assert row.component_id == min(reached, default=None)
    assert fingerprints.fingerprint_components(docs.where("false")).collect() == []


@pytest.mark.parametrize("crowded_above", [8, fingerprints.CROWDED])
def test_links_join_what_all_pairs_would(spark, crowded_above):
    rng, bits = random.Random(7), set()
    for _ in range(12):  # dense groups of fingerprints, and chains between them
        at = rng.getrandbits(64)
        for _ in range(30):
            for flip in rng.sample(range(64), rng.randrange(7)):
                at ^= 1 << flip
            bits.add(at)
    least = plain_components(bits)
    signed = spark.createDataFrame([(int(np.uint64(b).astype(np.int64)),) for b in bits], "bits long")
    joined = {b: b for b in bits}
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprints.near_links(signed, crowded_above).collect()]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if joined[a] != joined[b]:
                joined[a] = joined[b] = min(joined[a], joined[b])
                changed = True
    assert joined == least


def test_a_huge_text_has_the_fingerprint_of_its_shingles():
    words = [f"w{i % 1000}" for i in range(900_000)]
    text = " ".join(words).encode()
    assert len(text) > 4_000_000
    cycle = " ".join(words[:1003]).encode()  # each shingle of the long text once, and the same share of each
    assert fingerprints.fingerprint(text + b" w0 w1 w2") == fingerprints.fingerprint(cycle)
