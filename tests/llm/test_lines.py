import random

import numpy as np

from deskmetrics.llm import lines
from tests.llm.helpers import DOCUMENTS, by_id, documents


def sentence(rng, n=30):
    """An invented line."""
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(n))


def changed(rng, line, n):
    parts = line.split(" ")
    for i in rng.sample(range(len(parts)), n):
        parts[i] = "".join(rng.choices("abcdefgh", k=4))
    return " ".join(parts)


def brute(texts):
    """Lines that stay when every pair of lines is compared."""
    places = [(i, k, line) for i, text in sorted(texts.items()) for k, line in enumerate((text or "").split("\n")) if line.strip(" \t")]
    sets = [lines.shingle_set(line.encode()) for _, _, line in places]
    label = list(range(len(places)))
    links = [(i, j) for i in range(len(places)) for j in range(i) if lines.similarity(sets[i], sets[j]) >= 0.8]
    for _ in places:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    gone = {places[i][:2] for i, first in enumerate(label) if first != i}
    return {i: "\n".join(line for k, line in enumerate((text or "").split("\n")) if (i, k) not in gone) for i, text in texts.items()}


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(4)
    bases = [sentence(rng) for _ in range(40)] + ["ok", "the end", "x"]
    texts = {}
    for i in range(60):
        own = [rng.choice(bases) for _ in range(3)]
        own = [changed(rng, x, rng.choice([0, 0, 1, 2])) if len(x) > 20 else x for x in own] + [sentence(rng), "", " \t"]
        rng.shuffle(own)
        texts[i] = "\n".join(own)
    texts[60] = texts[3]
    docs = documents(spark, texts).selectExpr("*", "1 as cut_id", "2 as line", "3 as node")
    found = lines.remove_repeated_lines(docs)
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = by_id(found)
    assert {i: row.text for i, row in rows.items()} == brute(texts)
    assert all(row.n_chars == len(row.text) for row in rows.values())


def test_bands_find_nearly_all_similar_lines():
    rng = random.Random(1)
    pairs = [(line, changed(rng, line, 2)) for line in (sentence(rng, 25) for _ in range(400))]
    close = [(a.encode(), b.encode()) for a, b in pairs if 0.8 <= lines.similarity(lines.shingle_set(a.encode()), lines.shingle_set(b.encode())) < 0.9]
    keys = lines.band_keys(lines.signatures([x for pair in close for x in pair]))
    shared = (keys[::2] == keys[1::2]).any(axis=1)
    assert len(close) > 100 and shared.mean() > 0.99


def test_bands_find_similar_lines_of_any_length():
    rng = random.Random(2)
    for size in (10, 20, 30, 40, 100):  # distinct shingles of both lines together
        same, pairs = size * 4 // 5, []
        for _ in range(2000):
            text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size + lines.SHINGLE - 1))
            start = (size - same) // 2
            pairs.append((text[: start + same + lines.SHINGLE - 1].encode(), text[start:].encode()))
        close = [pair for pair in pairs if lines.similarity(*map(lines.shingle_set, pair)) >= 0.8]
        keys = lines.band_keys(lines.signatures([x for pair in close for x in pair]))
        assert len(close) > 1900 and (keys[::2] == keys[1::2]).any(axis=1).mean() > 0.98, size


def test_near_copies_of_one_line(spark):
    rng = random.Random(6)
    base = sentence(rng)
    texts = dict(enumerate([changed(rng, base, 1) for _ in range(60)] + [sentence(rng)]))
    rows = by_id(lines.remove_repeated_lines(documents(spark, texts)))
    assert {i: row.text for i, row in rows.items()} == brute(texts)


def test_sketches_keep_similar_lines_of_any_length():
    rng = random.Random(3)
    for size in (10, 20, 40, 100, 200):  # distinct shingles of both lines together
        same, pairs = size * 4 // 5, []
        for _ in range(2000):
            text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size + lines.SHINGLE - 1))
            start = (size - same) // 2
            pairs += [text[: start + same + lines.SHINGLE - 1].encode(), text[start:].encode()]
        bits = lines.sketches(lines.signatures(pairs))
        assert (np.bitwise_count(bits[::2] ^ bits[1::2]) <= lines.MOST_APART).mean() > 0.998, size


def test_chain_of_half_equal_lines_stays(spark):
    """Each line shares half its words with the next; here they also share a band by chance."""
    rng = random.Random(8)
    parts = [sentence(rng, 10) for _ in range(42)]
    chain = [" ".join(parts[i : i + 2]) for i in range(0, 40)]
    signature = lines.signatures([x.encode() for x in [*chain, chain[0] + " x"]])
    nodes = np.arange(41, dtype=np.uint64)
    group, members = lines.likely_groups(np.zeros(41, dtype=np.uint64), nodes, lines.sketches(signature))
    assert {0, 40} <= set(members.tolist()) and len(set(group.tolist())) == 1
    texts = dict(enumerate(chain))
    assert {i: row.text for i, row in by_id(lines.remove_repeated_lines(documents(spark, texts))).items()} == texts


def test_groups_with_the_same_smallest_node_are_one():
    keys = np.array([4, 4, 8, 4, 8, 9, 5, 5], dtype=np.uint64)
    nodes = np.array([3, 2, 3, 3, 2, 3, 7, 6], dtype=np.uint64)
    far = np.where(nodes == 7, np.uint64((1 << 60) - 1), np.uint64(0))
    group, members = lines.likely_groups(keys, nodes, far)
    assert members.tolist() == [2, 3, 2, 3] and group.tolist() == [2, 2, 2, 2]


def test_group_is_connected_as_by_all_pairs():
    rng = random.Random(9)
    base = sentence(rng)
    texts = [changed(rng, base, rng.choice([0, 1, 1, 2, 6])).encode() for _ in range(40)]
    sets = [lines.shingle_set(x) for x in texts]

    def spread(links):
        label = list(range(40))
        for _ in range(40):
            for i, j in links:
                label[i] = label[j] = min(label[i], label[j])
        return label

    pairs = [(i, j) for i in range(40) for j in range(i) if lines.similarity(sets[i], sets[j]) >= 0.8]
    found = lines.compare_group(sets, 0.8)
    assert spread(found) == spread(pairs) and len(found) < 40 < len(pairs)


def test_odd_rows(spark):
    assert lines.remove_repeated_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = [(None, "same line here", "en", "s", 1), (2, None, None, None, None), (3, "same line here", "en", "s", 1), (3, "same line here", "en", "s", 1), (4, "same line here", "en", "s", 1)]
    found = sorted(lines.remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).collect(), key=lambda r: r.doc_id or 0)
    assert [r.text for r in found] == ["same line here", None, "same line here", "same line here", ""]
