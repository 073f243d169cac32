"""The corpus stages on made-up documents with null ids, shared ids, repeated rows and clashing column names."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from barlab.llm import lines, mixing, shingle_join

rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(500)]


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def bad(n):
    return prose(n).upper() + "!!! $$$"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with labelled documents; shouted text stands for low quality."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(40) if i % 3 else bad(40)) for i in range(600)]
    good = prose(40)
    rows += [(1000, good), (1000, bad(40)), (1001, good + " more"), (None, good), (None, prose(40)), (None, bad(40))]
    rows += [(1002, good), (1002, good), (1003, None), (1004, "")]
    full = [(i, t, "en", f"s{(i or 0) % 2}", len(t or ""), "kept", 7) for i, t in rows]
    docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, _key string, key int")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 > 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_texts_that_share_an_id_are_judged_apart(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = Counter((r.doc_id, r.text) for r in kept.collect())
    expected = Counter((r.doc_id, r.text) for r in docs.collect() if r.text and "$$$" not in r.text)
    assert Counter({k: n for k, n in texts.items() if k[1]}) == expected


def test_one_row_of_each_group_stays(documents):
    base, other = prose(80), prose(80)
    rows = [(5, base), (5, other), (6, base + " x"), (None, base), (None, other), (7, base), (7, base), (8, None), (8, None), (None, prose(9))]
    rows += [(3, "one of two equal rows stays"), (3, "one of two equal rows stays")]
    kept = shingle_join.keep_one_of_each_group(documents(rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([rows[0], rows[1], rows[7], rows[8], rows[9], rows[10]])


def test_all_stages(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.where("round_trip").count() == encoded.count() > 300


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_removed_equal_those_of_all_pairs(documents):
    """Lines of words, of one long word and of a script without spaces, each with copies changed at random places."""
    texts = []
    for line in [prose(20), prose(40), "".join(rng.choice("abcdef") for _ in range(230)), "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(160)), prose(9)]:
        texts.append(line)
        for changes in (1, 2, 3, 4, 5, 7):
            changed = list(line)
            for at in rng.sample(range(len(line)), changes):
                changed[at] = rng.choice(["", " ", "zz", "y", "é"])
            texts.append("".join(changed))
    found = {r.doc_id: r.n_removed for r in lines.drop_known_lines(documents(list(enumerate(texts)))).collect()}
    for i, line in enumerate(texts):
        close = any(edits(line, t) <= max(1, min(len(line), len(t)) // 50) for t in texts[:i])
        assert found[i] == close, (i, len(line))


def test_columns_with_the_names_of_results(spark):
    docs = spark.createDataFrame([(1, "a line of a made-up text", "s", 9)], "doc_id long, text string, source string, n_removed int")
    assert lines.drop_known_lines(docs).where("n_removed = 0").columns == ["doc_id", "text", "source", "n_lines", "n_removed"]
    assert mixing.mix_sources(docs.withColumnRenamed("n_removed", "_key")).first()["_key"] == 9


def test_places_and_lengths_are_packed_in_two_bytes():
    """Below 65,536, every other half is 0, and those all stand together."""
    numbers = np.array([0, 7, 65535, 300, 65536, 2**31 - 1])
    assert lines._from_halves(lines._halves(numbers)).tolist() == numbers.tolist()
    assert lines._halves(numbers[:4])[8:] == bytes(8)
    assert len(lines._from_halves(b"")) == 0
