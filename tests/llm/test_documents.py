"""Document operators against brute force, on small made-up texts with odd rows among them."""

import os
import random
from collections import Counter

import pytest

from barlab.llm import language, lines, mixing, pieces, quality, repeats, shingle_join, toxicity

rng = random.Random(7)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


BASE, SHARED = prose(80), prose(60)
ROWS = [(i, prose(60) + "\n" + (SHARED if i % 2 else prose(30))) for i in range(1, 16)]
ROWS += [(20, BASE), (21, BASE), (22, BASE.replace(" ", "\t").upper()), (23, BASE + " one"), (24, prose(3) + " " + BASE)]
ROWS += [(30, None), (31, ""), (32, " \n "), (33, "two words"), (34, "Two  WORDS"), (35, "é" * 300), (36, "ab" * 400), (None, BASE), (20, BASE)]
ROWS += [(40, prose(20_000))]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(documents):
    found = shingle_join.near_duplicate_groups(documents(ROWS)).collect()
    rows = [(i, shingles(t)) for i, t in ROWS if i is not None]
    group = {i: i for i, _ in rows}
    for _ in rows:
        for i, x in rows:
            for j, y in rows:
                if x and y and 5 * len(x & y) >= 4 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    assert len(found) == len(ROWS)
    assert {r.doc_id: r.component_id for r in found} == group | {None: None}
    assert Counter(r.n_shingles for r in found) == Counter(len(shingles(t)) for _, t in ROWS)


def test_repeated_strings_equal_those_of_a_count(documents):
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(ROWS)).collect()}
    texts = [(i, (t or "").encode()) for i, t in ROWS]
    seen = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    for i, text in texts:
        gone = {b for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for b in range(k, k + 200)}
        assert (found[i].n_bytes, found[i].n_removed) == (len(text), len(gone)), i
        assert found[i].kept == bytes(x for b, x in enumerate(text) if b not in gone)
        assert found[i].n_spans == sum(b - 1 not in gone for b in gone)


def test_a_passage_met_often_is_counted_and_not_gathered(documents, monkeypatch):
    rows = [(i, f"{prose(20)} {SHARED} {prose(20 + i)}") for i in range(40)] + [(50, SHARED + SHARED), (51, SHARED + SHARED)]
    rows += [(60 + i, rows[0][1]) for i in range(20)]
    gathered, doubling = [], repeats._repeated_windows
    monkeypatch.setattr(repeats, "_repeated_windows", lambda anchored, *rest: gathered.append(anchored) or doubling(anchored, *rest))
    monkeypatch.setattr(repeats, "_OFTEN", 10)
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(rows)).collect()}
    seen = Counter(t[k : k + 200] for _, t in rows for k in range(len(t) - 199))
    for i, text in rows:
        gone = {b for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for b in range(k, k + 200)}
        assert found[i].kept.decode() == "".join(x for b, x in enumerate(text) if b not in gone), i
    texts = [r.key for r in gathered[0].collect()]
    assert len(texts) == len(set(texts)) < 10


def test_lines_that_came_before_go(documents):
    long = "this line is long enough to count"
    rows = [(1, f"{long}\nshort"), (2, f"short\n{long}!\nnew words stand in this line"), (3, f"{long}?!\n{long}"), (4, None), (5, "")]
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.drop_known_lines(documents(rows)).collect()}
    assert found == {
        1: (f"{long}\nshort", 2, 0),
        2: ("new words stand in this line", 3, 2),
        3: ("", 2, 2),
        4: (None, 0, 0),
        5: ("", 1, 0),
    }


def test_short_lines_go_only_if_they_are_the_same(documents):
    rows = [(1, "Menu\n\nHome\nMenu"), (2, "Menu\n\nHomes\n \t\nend"), (3, "\n \t\nend")]
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.drop_known_lines(documents(rows)).collect()}
    assert found == {1: ("Menu\n\nHome", 1), 2: ("\nHomes\n \t\nend", 1), 3: ("\n \t", 1)}


def test_longer_lines_may_differ_in_more_edits(documents):
    words = prose(60).split(" ")
    line = " ".join(words)
    one_word = " ".join([*words[:30], "other", *words[31:]])
    spread = " ".join(w + "x" if i % 10 == 5 else w for i, w in enumerate(words))
    many = " ".join(w + "x" if i % 3 == 0 else w for i, w in enumerate(words))
    unspaced = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(200))
    rows = [(1, line), (2, one_word), (3, spread), (4, many), (5, unspaced), (6, unspaced[:50] + "xyz" + unspaced[50:]), (7, line[:90]), (8, line[:88])]
    found = {r.doc_id: r.n_removed for r in lines.drop_known_lines(documents(rows)).collect()}
    assert found == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0, 6: 1, 7: 0, 8: 0}


def test_each_source_gets_its_share(documents):
    docs = documents([(i, prose(rng.randint(1, 40))) for i in range(600)] + [(None, "a b"), (700, None)])
    found = mixing.mix_report(docs).collect()
    taken = Counter()
    for r in found:
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source, size, target in {(r.source, r.source_size, r.target) for r in found}:
        assert target <= 3 * size and abs(taken[source] - target) <= 150
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(r.size for r in found))
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in found)


def test_pieces_equal_the_librarys(documents):
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = library.SentencePieceProcessor(model_file=path)
    model = pieces.read_model(path)
    texts = [(i, t) for i, (_, t) in enumerate([*ROWS, (0, "ﬁ①é  日本\n\tx = y**2 "), (0, "  😀 aaaaaaaaaaaa")])]
    encoded = pieces.encode_pieces(documents(texts), model)
    for row in encoded.collect():
        assert row.round_trip and row.pieces == encoder.encode(texts[row.doc_id][1] or "")
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in texts}


def test_languages_of_held_out_texts(documents):
    other = [w[::-1].translate(str.maketrans("abcdefghij", "klmnopqrst")) for w in WORDS]
    one = documents([(i, prose(30)) for i in range(60)], "one")
    two = documents([(i, " ".join(rng.choice(other) for _ in range(30))) for i in range(60, 120)], "two")
    odd = documents([(200, None), (201, "12 !"), (202, "")], None)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(one.union(two).union(odd)).collect()}
    assert all(found[i][0] == ("one" if i < 60 else "two") for i in range(120))
    assert found[200] == found[201] == found[202] == ("und", 0.0)


def test_classifiers_on_held_out_texts(spark, documents):
    """``badword`` stands for an insult, and shouted text for low quality."""
    rows, truth = [], []
    for i in range(1500):
        toxic, good = int(i % 5 == 1), int(i % 7 != 2)
        text = prose(20) + (" badword " if toxic else " ") + prose(20)
        rows.append((i, text if good else text.upper() + "!!! $$$")), truth.append((i, good, toxic))
    labels = spark.createDataFrame(truth + truth[:5] + [(None, 1, 1), (9000, 1, None)], "doc_id long, quality int, toxic int")
    docs = documents(rows + [(2000, None), (2001, "")])
    for scored, at in ((quality.score_quality(docs, labels), 1), (toxicity.score_toxicity(docs, labels), 2)):
        found = {r.doc_id: r for r in scored.collect()}
        held = [r for i, r in found.items() if i < 1500 and r.held_out]
        assert sum(r.predicted == truth[r.doc_id][at] for r in held) >= 0.95 * len(held) > 0
        assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 1502


def test_toxicity_learns_from_every_labelled_text(spark, documents, monkeypatch):
    """``badword`` stands for an insult; the texts fill several parts, which are trained side by side."""
    monkeypatch.setattr(toxicity, "PART_CHARS", 30_000)
    monkeypatch.setattr(toxicity, "_STEPS", 1_000)
    docs = documents([(i, prose(10) + (" badword " if i % 4 == 1 else " ") + prose(10)) for i in range(900)])
    labelled = docs.selectExpr("doc_id", "text", "lang", "int(doc_id % 4 = 1) as label")
    parts = toxicity._packed(labelled, ["en"]).collect()
    assert len(parts) > 2 and sum(len(r.sizes) // 4 for r in parts) == 900
    found = toxicity.score_toxicity(docs, labelled.selectExpr("doc_id", "label as toxic")).where("held_out").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 1) for r in found) >= 0.95 * len(found) > 0


def test_empty_tables(documents, spark):
    none = documents([])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert shingle_join.keep_one_of_each_group(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert lines.drop_known_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert language.predict_languages(none).count() == 0
    assert quality.score_quality(none, labels).count() == 0
    assert toxicity.score_toxicity(none, labels).count() == 0


def test_every_letter_counts_as_one():
    """The last planes of letters too."""
    letters = language.NGrams()._letters
    assert len(letters) == 0x34000 and not any(chr(code).isalpha() for code in range(0x34000, 0x110000))
    assert all((letters[code] > 0) == chr(code).isalpha() for code in range(0, 0x34000, 7))
